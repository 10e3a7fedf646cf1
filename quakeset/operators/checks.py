"""Validation: conform records to the contract, check them, and split off rejects.

Checks never raise.  Each failing check appends a struct
``(stage, reason, field, value)`` to an ordered ``errors`` array, so
``errors[0]`` is the first failure in the fixed order

    no_catalog_row | ambiguous_catalog_row, parse_error, no_waveform,
    dt_mismatch, bad_source_value, invalid_value | missing_mandatory (by
    contract field order), pga_mismatch, time_order, empty_waveform,
    duplicate_key

and quarantine is two filters over one frame.  All of it is projection, so it
runs in the same codegen stage as the join that precedes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import contract as C
from ..functions import times
from ..functions.values import clean_text, to_bool, to_double, to_whole
from . import records as R

PGA_RTOL = 0.25

ERROR_TYPE = "struct<stage:string,reason:string,field:string,value:string>"


def error(stage: str, reason: str | Column, field: Column | str | None = None,
          value: Column | None = None) -> Column:
    f = F.lit(field) if isinstance(field, str) or field is None else field
    v = value if value is not None else F.lit(None)
    r = F.lit(reason) if isinstance(reason, str) else reason
    return F.struct(F.lit(stage).alias("stage"), r.alias("reason"),
                    f.cast("string").alias("field"), v.cast("string").alias("value"))


# ------------------------------------------------------------------ contract casts

def cast_text(raw: Column, kind: str) -> Column:
    """Cast catalog text to a contract type (NULL on failure or when missing)."""
    if kind == "float":
        return to_double(raw)
    if kind == "int":
        return to_whole(raw)
    if kind == "bool":
        return to_bool(raw)
    if kind == "datetime":
        return times.parse_iso(raw)
    return clean_text(raw)


def conform_schema(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the contract fields present in a text table; mark the first failed cast.

    Extra columns go (except ``keep``).  Only null, blank and NaN take the default.
    ``error`` is 'invalid_value' and ``field`` the first contract field, in
    contract order, whose present text did not cast; that field is NULL.
    """
    present = [f for f in C.FIELDS if f.name in df.columns]
    text = {f.name: F.trim(F.col(f.name).cast("string")) for f in present}
    given = {n: F.coalesce((t != "") & (F.lower(t) != "nan"), F.lit(False)) for n, t in text.items()}
    casted = {f.name: text[f.name] if f.kind not in ("float", "int", "bool", "datetime")
              else cast_text(text[f.name], f.kind) for f in present}
    failed = [F.when(given[f.name] & casted[f.name].isNull(), F.lit(f.name)) for f in present]
    first_failed = F.coalesce(*failed) if failed else F.lit(None).cast("string")
    out = df.select(*keep, *[F.when(given[f.name], casted[f.name]).otherwise(F.lit(f.default)).cast(C.spark_type(f))
                             .alias(f.name) for f in present], first_failed.alias("field"))
    return out.select(*keep, *[f.name for f in present],
                      F.when(F.col("field").isNotNull(), F.lit("invalid_value")).alias("error"),
                      "field")


def out_of_list(name: str) -> Column:
    f = C.BY_NAME[name]
    c = F.col(name)
    return c.isNotNull() & ~c.isin(*f.values)


def missing(name: str) -> Column:
    c = F.col(name)
    if C.BY_NAME[name].kind == "float":
        return c.isNull() | F.isnan(c)
    return c.isNull()


def domain_violation(df: DataFrame) -> DataFrame:
    """First value-list field in contract order holding a value outside its list."""
    checks = [F.when(out_of_list(f.name), F.struct(F.lit(f.name).alias("field"),
                                                   F.col(f.name).cast("string").alias("value")))
              for f in C.value_list_fields() if f.name in df.columns]
    return df.withColumn("_domain", F.coalesce(*checks))


def mandatory_violation(df: DataFrame) -> DataFrame:
    names = [n for n in C.mandatory_fields() if n in df.columns]
    flags = F.array(*[F.when(missing(n), F.lit(n)) for n in names])
    return df.withColumns({"_missing": F.array_compact(flags)})


# ------------------------------------------------------------------ record checks

def pga_ok(computed: Column, stated: Column, rtol: float = PGA_RTOL) -> Column:
    """Both known and not NaN, and ``|computed - stated| <= rtol * |stated|``."""
    known = computed.isNotNull() & stated.isNotNull() & ~F.isnan(computed) & ~F.isnan(stated)
    return F.coalesce(known & (F.abs(computed - stated) <= F.lit(rtol) * F.abs(stated)), F.lit(False))


def time_order_ok(origin: Column, p: Column, s: Column) -> Column:
    """origin < P and P < S where both ends are known; origin is never compared with S."""
    return F.coalesce(origin < p, F.lit(True)) & F.coalesce(p < s, F.lit(True))


def conform_error(unknown_keys: Column | None = None, mandatory: bool = True) -> Column:
    """First contract-field failure in contract order: invalid_value or missing_mandatory.

    Only fields that carry a check (value lists, the two keys, mandatory
    fields) take part, as one CASE chain, so the expression stays small.
    """
    required = set(C.mandatory_fields()) if mandatory else set()
    chain = None
    for f in C.FIELDS:
        if f.name == "id":
            continue
        bad = out_of_list(f.name) if f.values else None
        if unknown_keys is not None and f.name in ("event_id", "station_id"):
            known = F.coalesce(F.array_contains(unknown_keys, f.name), F.lit(False))
            bad = known if bad is None else (bad | known)
        steps = []
        if bad is not None:
            steps.append((bad, error("conform", "invalid_value", f.name, F.col(f.name))))
        if f.name in required:
            steps.append((missing(f.name), error("conform", "missing_mandatory", f.name)))
        for cond, err in steps:
            chain = F.when(cond, err) if chain is None else chain.when(cond, err)
    return chain if chain is not None else F.lit(None).cast(ERROR_TYPE)


def validate(records: DataFrame, rtol: float = PGA_RTOL, check_pga: bool = True,
             check_times: bool = True, check_mandatory: bool = True) -> DataFrame:
    """Add generated fields and the ordered ``errors`` array to assembled records.

    Expects the record columns (``h1``/``h2``/``v`` structs), the contract
    fields, ``join_status`` (NULL when matched or header-only), optional
    ``source_error`` and ``unknown_keys``.  Adds ``available_components``,
    ``sampling_rate``, ``computed_pga`` and ``errors``.
    """
    have = set(records.columns)
    extra = {n: F.lit(None).cast(t) for n, t in (("join_status", "string"), ("source_error", "string"),
                                                ("unknown_keys", "array<string>")) if n not in have}
    extra.update({f.name: F.lit(None).cast(C.spark_type(f)) for f in C.FIELDS
                  if f.name not in have and f.name != "id"})
    generated = {
        "_comp": R.component_failure(),
        "available_components": R.available_components(),
        "sampling_rate": R.sampling_rate(R.common_dt()),
        "computed_pga": R.peaks()["pga"],
    }
    defaults = {f.name: F.coalesce(F.col(f.name), F.lit(f.default).cast(C.spark_type(f)))
                for f in C.FIELDS if f.default is not None and f.name not in generated}
    base = [c for c in records.columns if c not in generated and c not in defaults]
    df = records.select(*base, *[v.alias(k) for k, v in extra.items() if k not in defaults and k not in generated],
                        *[v.alias(k) for k, v in generated.items()],
                        *[(F.coalesce(F.col(k) if k in have else extra[k],
                                      F.lit(C.BY_NAME[k].default).cast(C.spark_type(C.BY_NAME[k])))).alias(k)
                          for k in defaults])
    comp = F.col("_comp")
    errs = [
        F.when(F.col("join_status").isin("no_catalog_row", "ambiguous_catalog_row"),
               error("join", F.col("join_status"))),
        F.when(comp == "parse_error", error("parse", "parse_error"))
         .when(comp == "no_waveform", error("components", "no_waveform"))
         .when(comp == "dt_mismatch", error("components", "dt_mismatch")),
        F.when(F.col("source_error").isNotNull(), error("conform", "bad_source_value")),
        conform_error(F.col("unknown_keys"), mandatory=check_mandatory),
    ]
    if check_pga:
        errs.append(F.when(~pga_ok(F.col("computed_pga"), F.col("PGA"), rtol),
                           error("checks", "pga_mismatch")))
    if check_times:
        errs.append(F.when(~time_order_ok(F.col("origin_time"), F.col("p_wave_arrival_time"),
                                          F.col("s_wave_arrival_time")), error("checks", "time_order")))
    errs.append(F.when(comp == "empty_waveform", error("components", "empty_waveform")))
    keep = [c for c in df.columns if c != "_comp"]
    return df.select(*keep, F.array_compact(F.array(*[e.cast(ERROR_TYPE) for e in errs])).alias("errors"))


def resolve_duplicates(checked: DataFrame, keys: tuple[str, ...] = ("event_id", "station_id")) -> DataFrame:
    """Among error-free records sharing ``keys``, keep the smallest ``record_key``.

    The per-key minimum is a partial aggregation (map-side combine), so a key
    shared by many records never lands whole in one task; the join back is a
    plain equi-join that AQE can split when a key is hot.
    """
    clean = checked.filter(F.size("errors") == 0)
    best = clean.groupBy(*keys).agg(F.min("record_key").alias("_keep_key"),
                                    F.count(F.lit(1)).alias("n_sets"))
    out = left_join_skipping_nulls(checked, best, list(keys))
    dup = (F.size("errors") == 0) & (F.col("record_key") != F.col("_keep_key"))
    return out.withColumn(
        "errors", F.when(dup, F.array(error("dedupe", "duplicate_key").cast(ERROR_TYPE)))
        .otherwise(F.col("errors"))).withColumn(
        "keep", F.size("errors") == 0)


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on nullable keys without hashing every NULL-key row into one task.

    Rows with a NULL key can never match, so they bypass the join and get
    NULL right-side columns; only keyed rows are shuffled.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    matched = left.filter(~has_null).join(right, keys, "left")
    extra = [f for f in right.schema.fields if f.name not in keys]
    unmatched = left.filter(has_null).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched)


def rejects(checked: DataFrame) -> DataFrame:
    """One row per rejected record with its first failure."""
    first = F.get(F.col("errors"), 0)
    return checked.filter(F.size("errors") > 0).select(
        "record_key", R.first_path().alias("path"), first["stage"].alias("stage"),
        first["reason"].alias("reason"), first["field"].alias("field"), first["value"].alias("value"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("errors") == 0)

"""The chain every source shares after its records are assembled and joined.

validate -> resolve duplicates -> split accepted / rejected -> dense ids ->
contract projection.  ``Harmonized`` carries the checked records plus the
views derived from them; nothing is computed until a view is used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from .. import contract as C
from ..operators import checks, ids
from ..session import materialize
from ..sources.store import MIN_SUCCESS_RATIO


@dataclass
class Harmonized:
    """Result of one source job.

    ``checked`` has one row per record with its ``errors``; ``metadata`` the
    accepted records in contract order with ids; ``rejects`` the first
    failure of every rejected record; ``samples`` gives the samples of all files, or of those whose
    ``path`` is in a given table, as ``(path, samples)`` for the waveform
    store.  Publishing needs a share of at least ``min_success`` accepted records.
    ``observed`` holds what was counted in files and catalogs as the job read them.
    """
    source: str
    checked: DataFrame
    samples: Callable[[DataFrame | None], DataFrame] | None = None
    skipped: DataFrame | None = None
    extra_rejects: DataFrame | None = None
    min_success: float = MIN_SUCCESS_RATIO
    observed: list[Observation] = field(default_factory=list)
    _metadata: DataFrame | None = field(default=None, repr=False)

    @property
    def accepted(self) -> DataFrame:
        return checks.accepted(self.checked)

    @property
    def metadata(self) -> DataFrame:
        if self._metadata is None:
            self._metadata = number_records(self.accepted)
        return self._metadata

    @property
    def rejects(self) -> DataFrame:
        out = checks.rejects(self.checked)
        if self.extra_rejects is not None:
            out = out.unionByName(self.extra_rejects)
        return out


def counted(table: DataFrame, name: str, observed: list[Observation], **counts: Column) -> DataFrame:
    """The same table, whose first full read also makes these counts; they are added to ``observed``."""
    observed.append(Observation(name))
    return table.observe(observed[-1], *[v.alias(k) for k, v in counts.items()])


def number_records(accepted: DataFrame) -> DataFrame:
    """Dense ids 1..n by (event_id, station_id) and the contract projection."""
    keep = [f.name for f in C.FIELDS if f.name != "id"] + ["record_key"]
    numbered = ids.assign_dense_ids(accepted.select(*keep), ["event_id", "station_id"])
    return numbered.select(*contract_columns(), "record_key")


def contract_columns() -> list:
    return [F.col(f.name).cast(C.spark_type(f)).alias(f.name) for f in C.FIELDS]


def finish(records: DataFrame, source: str, **kw) -> Harmonized:
    rtol = kw.pop("rtol", checks.PGA_RTOL)
    checked = checks.validate(records, rtol=rtol, **{k: v for k, v in kw.items()
                                                     if k in ("check_pga", "check_times", "check_mandatory")})
    # every output (duplicates, metadata, rejects, summaries) derives from this one copy
    checked = materialize(checked.drop("consensus"), f"{source}-checked")
    checked = checks.resolve_duplicates(checked)
    return Harmonized(source=source, checked=checked,
                      samples=kw.get("samples"), skipped=kw.get("skipped"),
                      extra_rejects=kw.get("extra_rejects"),
                      min_success=kw.get("min_success", MIN_SUCCESS_RATIO), observed=kw.get("observed", []))

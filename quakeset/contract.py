"""The harmonized-record contract: 48 fields, their types, defaults and lists.

Every dataset this library publishes has exactly these columns, in this order.
The contract is kept as data and compiled into a Spark ``StructType`` and into
column expressions that cast, default and check values.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # float | int | bool | datetime | str
    mandatory: bool = False
    default: object = None
    values: tuple = ()
    help: str = ""
    unit: str = ""
    extra: dict = dc_field(default_factory=dict)


# Allowed values of the value-list fields, exactly as the contract states them.
ORIGIN_TIME_RESOLUTIONS = ("Y", "M", "D", "H", "m", "s")
MAGNITUDE_TYPES = ("ML", "mb", "Ms", "Mw", "MJ", "MD", "Md", "MV", "Mv")
FAULT_TYPES = ("Strike-Slip", "Normal", "Reverse", "Reverse-Oblique", "Normal-Oblique")
REGIONS = (0, 1, 2, 3, 4, 5)
FILTER_TYPES = ("O", "A", "C")
COMPONENT_PATTERNS = ("H", "HH", "HV", "V", "HHV")

# The 48 contract fields in output order.
FIELDS: tuple[Field, ...] = (
    Field("id", "int", mandatory=True, help="record number, unique within a dataset"),
    Field("epicentral_distance", "float", mandatory=True, unit="km"),
    Field("rupture_distance", "float", unit="km"),
    Field("rupture_distance2", "float", unit="km"),
    Field("joyner_boore_distance", "float", unit="km"),
    Field("joyner_boore_distance2", "float", unit="km"),
    Field("hypocentral_distance", "float", unit="km"),
    Field("fault_normal_distance", "float", unit="km"),
    Field("fault_parallel_distance", "float", unit="km"),
    Field("event_id", "str", mandatory=True),
    Field("origin_time", "datetime", mandatory=True),
    Field("origin_time_resolution", "str", mandatory=True, values=ORIGIN_TIME_RESOLUTIONS),
    Field("event_latitude", "float", mandatory=True, unit="degrees"),
    Field("event_longitude", "float", mandatory=True, unit="degrees"),
    Field("magnitude", "float", mandatory=True),
    Field("magnitude_type", "str", values=MAGNITUDE_TYPES),
    Field("event_depth", "float", mandatory=True, unit="km"),
    Field("depth_to_top_of_fault_rupture", "float", unit="km"),
    Field("fault_rupture_width", "float", unit="km"),
    Field("dip", "float", unit="degrees"),
    Field("dip2", "float", unit="degrees"),
    Field("rake", "float", unit="degrees"),
    Field("rake2", "float", unit="degrees"),
    Field("strike", "float", unit="degrees"),
    Field("strike2", "float", unit="degrees"),
    Field("fault_type", "str", values=FAULT_TYPES),
    Field("station_id", "str", mandatory=True),
    Field("z1", "float", unit="m"),
    Field("z2pt5", "float", unit="km"),
    Field("vs30", "float", unit="m/s"),
    Field("vs30measured", "bool", default=True),
    Field("station_latitude", "float", mandatory=True, unit="degrees"),
    Field("station_longitude", "float", mandatory=True, unit="degrees"),
    Field("region", "int", default=0, values=REGIONS),
    Field("filter_type", "str", values=FILTER_TYPES),
    Field("filter_order", "int", default=0),
    Field("lower_cutoff_frequency_h1", "float", unit="Hz"),
    Field("lower_cutoff_frequency_h2", "float", unit="Hz"),
    Field("upper_cutoff_frequency_h1", "float", unit="Hz"),
    Field("upper_cutoff_frequency_h2", "float", unit="Hz"),
    Field("lowest_usable_frequency_h1", "float", unit="Hz"),
    Field("lowest_usable_frequency_h2", "float", unit="Hz"),
    Field("available_components", "str", mandatory=True, values=COMPONENT_PATTERNS),
    Field("sampling_rate", "int", mandatory=True, default=0, unit="Hz"),
    Field("start_time", "datetime"),
    Field("p_wave_arrival_time", "datetime"),
    Field("s_wave_arrival_time", "datetime"),
    Field("PGA", "float", unit="m/s2"),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in FIELDS)
BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}

_SPARK_TYPES = {
    "float": T.DoubleType(),
    "int": T.LongType(),
    "bool": T.BooleanType(),
    "datetime": T.TimestampNTZType(),
    "str": T.StringType(),
}


def spark_type(f: Field) -> T.DataType:
    return _SPARK_TYPES[f.kind]


def schema() -> T.StructType:
    """The contract as a Spark schema; each field carries its contract metadata."""
    return T.StructType([
        T.StructField(f.name, spark_type(f), True, metadata=field_metadata(f))
        for f in FIELDS
    ])


def field_metadata(f: Field) -> dict:
    meta = {"kind": f.kind, "mandatory": f.mandatory}
    if f.default is not None:
        meta["default"] = f.default
    if f.values:
        meta["values"] = list(f.values)
    if f.unit:
        meta["unit"] = f.unit
    return meta


def mandatory_fields(exempt: tuple[str, ...] = ("id",)) -> list[str]:
    """Mandatory fields in contract order; ``id`` is assigned after validation."""
    return [f.name for f in FIELDS if f.mandatory and f.name not in exempt]


def value_list_fields() -> list[Field]:
    return [f for f in FIELDS if f.values]


def as_records() -> list[dict]:
    """The contract as plain rows, for storing beside a published table."""
    rows = []
    for pos, f in enumerate(FIELDS, start=1):
        rows.append({
            "ordinal": pos,
            "name": f.name,
            "kind": f.kind,
            "mandatory": f.mandatory,
            "default": None if f.default is None else str(f.default),
            "values": None if not f.values else ",".join(str(v) for v in f.values),
            "unit": f.unit or None,
        })
    return rows

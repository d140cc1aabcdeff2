"""Declared schemas and column-name lists of the survey tables.

Reading with a declared schema avoids an inference pass over the data and
fails loudly when a file drifts from the expected layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten quantitative terrain measures, in the order of the raw file layout.
TERRAIN = [
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
]

WILDERNESS = [f"wilderness_area_{i}" for i in range(1, 5)]
SOIL = [f"soil_type_{i}" for i in range(1, 41)]

# Positional names of the 55 integer fields of a raw batch-file line.
RAW_FIELDS = TERRAIN + WILDERNESS + SOIL + ["cover_type"]

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_TS = T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COVER_CELLS = _struct(
    [("cell_id", _LONG), ("batch_id", _LONG), ("tile", _STR), ("observed_at", _TS)]
    + [(c, _INT) for c in RAW_FIELDS]
)

SURVEY_BATCHES = _struct([
    ("batch_id", _LONG), ("tile", _STR), ("crew_code", _STR), ("survey_date", _TS),
    ("received_at", _TS), ("source_file", _STR), ("declared_rows", _INT), ("note", _STR),
])

COVER_LINES = _struct([("source_file", _STR), ("line_no", _LONG), ("line", _STR)])

COVER_CLASSES = _struct([("cover_code", _INT), ("cover_name", _STR)])
WILDERNESS_AREAS = _struct([("area_no", _INT), ("area_name", _STR)])
SOIL_TYPES = _struct([("soil_no", _INT), ("elu_code", _STR), ("soil_desc", _STR)])
ZONES = _struct([("zone_digit", _INT), ("zone_name", _STR)])

TABLE_SCHEMAS = {
    "cover_cells": COVER_CELLS,
    "survey_batches": SURVEY_BATCHES,
    "cover_lines": COVER_LINES,
    "cover_classes": COVER_CLASSES,
    "wilderness_areas": WILDERNESS_AREAS,
    "soil_types": SOIL_TYPES,
    "climatic_zones": ZONES,
    "geologic_zones": ZONES,
}

# Columns of the clean current-cell table.
CLEAN_COLUMNS = (
    ["cell_id", "batch_id", "tile", "observed_at"]
    + TERRAIN
    + ["wilderness_area", "soil_type", "cover_type"]
)

# Typed rows of an ingested batch file.
INGESTED_SCHEMA = _struct(
    [("source_file", _STR), ("line_no", _LONG)] + [(c, _INT) for c in RAW_FIELDS]
)

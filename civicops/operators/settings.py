"""Settings: typed values from text, per-project maps, sync with declared settings and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPE_TAGS = ("int", "float", "bool", "string", "list", "object")
#: Other names of type tags.
TAG_NAMES = {"dict": "object", "password": "string"}


def coerce_values(df: DataFrame, value: str = "value", type_tag: str = "type") -> DataFrame:
    """Parse text by a per-row type tag into typed columns plus ``error``.

    Nothing is evaluated: integers and floats use ``try_cast``, booleans accept
    true/false/1/0 (any case), lists and objects must be JSON of that shape.
    Exactly one of the typed columns is set when ``error`` is NULL.
    """
    v, tag = F.col(value), F.lower(F.col(type_tag))
    for name, same in TAG_NAMES.items():
        tag = F.when(tag == name, same).otherwise(tag)
    text = F.trim(v)
    as_int = text.try_cast("long")
    as_float = text.try_cast("double")
    low = F.lower(text)
    as_bool = F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))
    parsed = F.try_parse_json(v)
    kind = F.schema_of_variant(parsed)
    as_list = F.when(kind.startswith("ARRAY"), F.to_json(parsed))
    as_object = F.when(kind.startswith("OBJECT"), F.to_json(parsed))
    error = (F.when(~tag.isin(*TYPE_TAGS) | tag.isNull(), F.lit("unknown_type"))
             .when(v.isNull(), F.lit("missing_value"))
             .when((tag == "int") & as_int.isNull(), F.lit("not_int"))
             .when((tag == "float") & as_float.isNull(), F.lit("not_float"))
             .when((tag == "bool") & as_bool.isNull(), F.lit("not_bool"))
             .when((tag == "list") & as_list.isNull(), F.lit("not_list"))
             .when((tag == "object") & as_object.isNull(), F.lit("not_object")))
    ok = error.isNull()
    return df.select(
        "*",
        F.when(ok & (tag == "int"), as_int).alias("int_value"),
        F.when(ok & (tag == "float"), as_float).alias("float_value"),
        F.when(ok & (tag == "bool"), as_bool).alias("bool_value"),
        F.when(ok & (tag == "string"), v).alias("string_value"),
        F.when(ok & (tag == "list"), as_list).alias("list_json"),
        F.when(ok & (tag == "object"), as_object).alias("object_json"),
        error.alias("error"))


def settings_map(rows: DataFrame, version: int | None = None, project: str = "project", key: str = "key",
                 value: str = "value", version_col: str = "conf_version", time_col: str | None = "update_time") -> DataFrame:
    """One map per project from ``(project, key, value)`` rows of one version (the newest when ``None``).

    Duplicate keys keep the most recently updated value (then the largest), so
    ``map_from_entries`` never sees a repeated key.
    """
    if version is None:
        newest = rows.agg(F.max(version_col).alias("_v"))
        chosen = rows.join(newest, F.col(version_col) == F.col("_v"), "left_semi")
    else:
        chosen = rows.where(F.col(version_col) == version)
    order = [F.col(time_col)] if time_col else []
    one = chosen.groupBy(project, key).agg(F.max(F.struct(*order, F.col(value).alias("v"))).alias("_b"))
    return one.groupBy(project).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col("_b.v"))))).alias("settings"),
        F.count(F.lit(1)).alias("keys"))

"""The shop's deliveries: raw comma-separated records parsed into invoice lines, damaged ones set aside.

Records arrive as texts in a table, so a quoted line break never forces a file into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.ids import id_is_missing
from segmentkit.tables import RAW_COLUMNS

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_RECORD = rf'\A(?:,(?:{_QUOTED}|(?!")[^,\r\n]*+)){{{len(RAW_COLUMNS)}}}\z'
_FIELD = rf",({_QUOTED}|[^,]*+)"
_US_TIME = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d)\z"
_ISO_TIME = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\z"


def _time_or_null(text: Column) -> Column:
    """The invoice time, or null if the text has neither of the shop's layouts or names no real time."""

    def made(pattern: str, order: tuple[int, ...]) -> Column:
        parts = [F.regexp_extract(text, pattern, i).try_cast("int") if i else F.lit(0) for i in order]
        return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")))

    return F.coalesce(made(_US_TIME, (3, 1, 2, 4, 5, 0)), made(_ISO_TIME, (1, 2, 3, 4, 5, 6)))


def parse_records(export: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``record_id, record, accepted``, the columns in ``keep`` and the invoice line of every record that is no header.

    A record is accepted if it has all eight fields, sound quotes, numbers that are
    numbers or missing, and a valid invoice time; otherwise its line is null.
    """
    # A comma in front makes every field, also an empty first one, start alike.
    fields = F.when(F.concat(F.lit(","), "record").rlike(_RECORD), F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_FIELD), F.lit(1)))
    plain = F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    split = export.select("record_id", "record", *keep, plain.alias("f"))
    split = split.where(~F.coalesce(F.col("f") == F.array(*map(F.lit, RAW_COLUMNS)), F.lit(False)))
    raw = {name: F.col("f")[i] for i, name in enumerate(RAW_COLUMNS)}
    quantity = F.when(raw["Quantity"].rlike(r"\A-?\d+\z"), raw["Quantity"].try_cast("bigint"))
    price = F.when(raw["UnitPrice"].rlike(r"\A-?\d+(\.\d+)?\z"), raw["UnitPrice"].try_cast("double"))
    time = _time_or_null(raw["InvoiceDate"])
    sound = (quantity.isNotNull() | id_is_missing(raw["Quantity"])) & (price.isNotNull() | id_is_missing(raw["UnitPrice"])) & time.isNotNull()
    accepted = F.col("f").isNotNull() & sound
    values = {name: F.nullif(text, F.lit("")) for name, text in raw.items()} | {"Quantity": quantity, "UnitPrice": price, "InvoiceDate": time}
    return split.select("record_id", "record", *keep, accepted.alias("accepted"), *(F.when(accepted, values[name]).alias(name) for name in RAW_COLUMNS))


def load_deliveries(export: DataFrame, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Store accepted lines and, with their text, rejected records as two tables under ``root``; a rerun replaces both.

    Returns all records as ``record_id, accepted``, the columns in ``keep`` and their invoice lines.
    """
    spark = export.sparkSession
    parsed = parse_records(export, keep)
    parsed.where("accepted").drop("record", "accepted").write.mode("overwrite").parquet(f"{root}/delivered_lines")
    parsed.where("not accepted").select("record_id", "record", *keep).write.mode("overwrite").parquet(f"{root}/quarantine")
    lines = spark.read.parquet(f"{root}/delivered_lines").withColumn("accepted", F.lit(True))
    damaged = spark.read.parquet(f"{root}/quarantine").select("record_id", *keep, F.lit(False).alias("accepted"))
    return lines.unionByName(damaged, allowMissingColumns=True).select("record_id", "accepted", *keep, *RAW_COLUMNS)

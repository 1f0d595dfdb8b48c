"""Decoding observation messages and selecting the precipitation readings to roll up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainledger.functions.scalars import country_of, year_of_yyyymmdd

# JSON keys of an observation message (case-sensitive) with their types and our column names.
OBSERVATION_FIELDS = (
    ("StationId", T.StringType(), "station_id"),
    ("Date", T.IntegerType(), "date"),
    ("Variable", T.StringType(), "variable"),
    ("Value", T.IntegerType(), "value"),
    ("M_Flag", T.StringType(), "m_flag"),
    ("Q_Flag", T.StringType(), "q_flag"),
    ("S_Flag", T.StringType(), "s_flag"),
    ("ObsTime", T.StringType(), "obs_time"),
)

OBSERVATION_COLUMNS = [name for _, _, name in OBSERVATION_FIELDS]
BROKER_COLUMNS = ["topic", "partition", "offset"]

# The measured variable that is rolled up.
PRECIPITATION = "PRCP"

# Parser options: keys must be double-quoted as JSON requires, and NaN is not a number.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
# A second object after the payload: it is read only if the payload is one whole JSON value.
_END = "_end_of_payload"
_TEXT_FIELDS = [key for key, dtype, _ in OBSERVATION_FIELDS if isinstance(dtype, T.StringType)]

# What rollups and the daily archive need of an observation.
READING_FIELDS = ("station_id", "date", "variable", "value", "q_flag")


def payload_text(value: F.Column) -> F.Column:
    """The payload as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_observations(messages: DataFrame, keep=tuple(BROKER_COLUMNS), fields=tuple(OBSERVATION_COLUMNS)) -> DataFrame:
    """One row per message: the ``keep`` columns and the observation fields, all eight or only ``fields``.

    Integers must be JSON integers in 32-bit range and strings JSON strings; anything else in a
    field, JSON null included, gives null. A tombstone, bytes that are not UTF-8, malformed JSON,
    text after the object or a non-object gives all fields null. Keys are matched exactly;
    unknown keys are ignored.
    """
    wanted = [field for field in OBSERVATION_FIELDS if field[2] in fields]
    schema = T.ArrayType(T.StructType(
        [T.StructField(key, T.VariantType() if key in _TEXT_FIELDS else dtype) for key, dtype, _ in wanted]
        + [T.StructField(_END, T.IntegerType())]))
    text = F.col("value").cast("string")
    framed = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')))
    # Exploding a one-element array parses each payload once: filters on the fields cannot
    # be pushed below the generator, so the parser is not repeated per referenced field.
    parsed = messages.select(*keep, F.explode(F.array(F.from_json(framed, schema, _JSON_OPTIONS))).alias("_parsed"))
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))[_END] == 1)
    payload = F.when(whole, F.get("_parsed", F.lit(0)))

    def field(key: str) -> F.Column:
        if key not in _TEXT_FIELDS:
            return payload[key]
        return F.when(F.schema_of_variant(payload[key]) == "STRING", F.try_variant_get(payload[key], "$", "string"))

    return parsed.select(*keep, *[field(key).alias(name) for key, _, name in wanted])


def is_undecodable() -> F.Column:
    """True when all eight observation fields are null."""
    condition = F.lit(True)
    for name in OBSERVATION_COLUMNS:
        condition = condition & F.col(name).isNull()
    return condition


def filter_variable(obs: DataFrame, variable: str = PRECIPITATION) -> DataFrame:
    """Keep readings of one variable, matched exactly (case and spaces count)."""
    return obs.where(F.col("variable") == F.lit(variable))


def filter_quality(obs: DataFrame) -> DataFrame:
    """Keep readings whose quality flag is absent; an empty-string flag is a flag."""
    return obs.where(F.col("q_flag").isNull())


def derive_keys(obs: DataFrame) -> DataFrame:
    """Add ``year`` (null for an invalid date) and ``country`` (station id prefix)."""
    return obs.withColumns({"year": year_of_yyyymmdd(F.col("date")), "country": country_of(F.col("station_id"))})


def payload_digest() -> F.Column:
    """SHA-256 of the payload bytes: 32 bytes that stand for the payload in a shuffle."""
    return F.unhex(F.sha2("value", 256))


def kept_precipitation(messages: DataFrame, variable: str = PRECIPITATION, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded, unflagged readings of ``variable`` with their year and country.

    Only the fields the rollups need and the ``keep`` columns of the messages are decoded. A payload
    that neither spells the variable nor has a JSON escape cannot name it, and is not parsed.
    """
    text = F.col("value").cast("string")
    obs = decode_observations(messages.where(text.contains(variable) | text.contains("\\")), keep, READING_FIELDS)
    obs = filter_quality(filter_variable(obs, variable))
    return derive_keys(obs).select(*keep, "country", "station_id", "year", "value")


def distinct_precipitation(messages: DataFrame, variable: str = PRECIPITATION) -> DataFrame:
    """``kept_precipitation`` with each payload of a topic counted once, however often it was sent.

    Rows with one digest are equal in every field, so copies are told apart by the digest and the
    few decoded fields alone; a partial distinct leaves one copy per task before the shuffle.
    """
    digests = messages.where(F.col("value").isNotNull()).withColumn("digest", payload_digest())
    return kept_precipitation(digests, variable, keep=("topic", "digest")).distinct().drop("topic", "digest")


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose eight decoded fields are all null, with the payload kept as text."""
    with_text = messages.withColumn("payload", payload_text(F.col("value")))
    decoded = decode_observations(with_text, keep=("topic", "partition", "offset", "payload"))
    return (decoded.where(is_undecodable())
            .select("topic", "partition", "offset", F.col("payload").isNull().alias("tombstone"), "payload"))

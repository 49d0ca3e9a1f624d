"""Parse the live feed's JSON responses, which contain parallel arrays, into landing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    from_json,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    schema_of_variant,
    sha2,
    struct,
    transform,
    trim,
    upper,
    when,
)

from barmart.functions.prices import PRICE_COLUMNS
from barmart.sources.schemas import FEED_RESPONSES
from barmart.sources.scratch import materialize

# Volumes are parsed as variants because an integer may be written as 100.0 or 1e2.
BODY_SCHEMA = """struct<
    dates: array<string>, open: array<double>, high: array<double>,
    low: array<double>, close: array<double>, volume: array<variant>, _corrupt_record: string
>"""
_ARRAY_FIELDS = ("dates", *PRICE_COLUMNS, "volume")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `answer` and a rejection `reason`, null for valid responses."""
    sizes = [array_size(f"answer.{name}") for name in _ARRAY_FIELDS]
    reason = (
        when(isnull("http_status"), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(isnull("body") | (trim("body") == ""), "empty_body")
        .when(isnull("answer"), "malformed_body")
        .when(exists(array(*sizes), isnull), "missing_array")
        .when(least(*sizes) != greatest(*sizes), "uneven_arrays")
        .when(~forall("answer.dates", _is_valid_iso_date), "bad_date")
    )
    # Use a generator (explode) so each body is parsed once. With a plain column, Catalyst would
    # inline the parse expression into every downstream filter predicate that references it.
    parsed = _repartition_for_parsing(responses).select(
        "*", explode(array(_parse_body())).alias("sent")
    )
    volumes = col("sent.volume")
    is_well_formed = isnull("sent._corrupt_record") & ~exists(
        volumes, _is_invalid_volume
    ).eqNullSafe(True)
    bigint_volumes = transform(volumes, lambda value: value.try_cast("bigint"))
    payload = when(is_well_formed, col("sent").withField("volume", bigint_volumes))
    return parsed.select(*responses.columns, payload.alias("answer")).withColumn(
        "reason", reason
    )


def explode_feed_bars(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one landing row per bar, with response ID and array index."""
    zipped_bars = arrays_zip(
        *(col(f"answer.{name}").alias(name) for name in _ARRAY_FIELDS)
    )
    return (
        parsed.filter("reason IS NULL")
        .select("*", posexplode(zipped_bars).alias("bar_index", "bar"))
        .select(
            "response_id",
            "bar_index",
            "ticker",
            col("bar.dates").cast("date").cast("timestamp_ntz").alias("date"),
            *(f"bar.{name}" for name in (*PRICE_COLUMNS, "volume")),
            col("fetched_at").alias("ingested_at"),
        )
    )


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return invalid responses with their original columns and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(*FEED_RESPONSES.names, "reason")


def compute_call_stats(parsed: DataFrame) -> DataFrame:
    """Count total calls, failed calls and calls since the last success per upper-cased ticker."""
    calls = materialize(
        parsed.selectExpr(
            "upper(ticker) AS ticker", "fetched_at", "reason IS NOT NULL AS failed"
        )
    )
    last_success_at = F.max(when(~col("failed"), col("fetched_at"))).alias(
        "last_good_at"
    )
    # Materializing both sides lets AQE split the skewed partitions of heavily polled tickers.
    return (
        calls.join(materialize(calls.groupBy("ticker").agg(last_success_at)), "ticker")
        .groupBy("ticker")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            expr(
                "count_if((fetched_at > last_good_at) IS NOT FALSE) AS unrecovered_calls"
            ),
            F.max("last_good_at").alias("last_good_at"),
        )
    )


def compute_feed_states(parsed: DataFrame) -> DataFrame:
    """Compute `feed_state` and `failed_calls` per upper-cased ticker.

    The state is 'unserved' if every call failed, 'failing' if the latest call failed, 'recovered'
    if only earlier calls failed, and 'clean' otherwise.
    """
    failed = isnotnull("reason")
    last_call = F.max(struct("fetched_at", "response_id", failed.alias("failed")))
    state = (
        when(bool_and(failed), "unserved")
        .when(last_call["failed"], "failing")
        .when(bool_or(failed), "recovered")
        .otherwise("clean")
    )
    calls_by_ticker = parsed.groupBy(upper("ticker").alias("ticker"))
    return calls_by_ticker.agg(
        state.alias("feed_state"), count_if(failed).alias("failed_calls")
    )


def _repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition if there are fewer input files than the default parallelism.

    JSON compresses well, so a few files, each read by a single task, can hold a lot of data.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses
        if len(responses.inputFiles()) >= parallelism
        else responses.repartition(parallelism)
    )


def _parse_body() -> Column:
    """Parse the body with `BODY_SCHEMA`, returning null unless it is exactly one JSON value."""
    # The parser ignores anything after the first value, so wrap the body in an array with its hash
    # as a sentinel. The sentinel parses as the second element only if the body neither closes the
    # array nor leaves anything unterminated.
    sentinel = sha2("body", 256)
    wrapped_body = concat(lit("["), "body", lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed_sentinels = from_json(
        wrapped_body, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS
    )["seal"]
    is_single_value = F.slice(parsed_sentinels, 2, 2) == array(sentinel)
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}
    return when(is_single_value, from_json("body", BODY_SCHEMA, options))


def _is_invalid_volume(value: Column) -> Column:
    """Return whether a JSON value is neither null nor a 64-bit integer."""
    as_bigint = value.try_cast("bigint")
    is_lossless = (value.try_cast("decimal(38, 19)") == as_bigint) & (
        value.try_cast("double") == as_bigint
    )
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return ~(
        value.isNull()
        | is_variant_null(value)
        | (is_number & is_lossless).eqNullSafe(True)
    )


def _is_valid_iso_date(text: Column) -> Column:
    return text.try_cast("date").isNotNull() & text.rlike(_ISO_DATE_PATTERN)

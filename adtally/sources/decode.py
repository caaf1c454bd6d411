"""Decoding and encoding topic messages as Spark jobs.

Decoding uses Spark's native ``from_avro`` when the spark-avro package is
loaded.  Otherwise, and for the validity checks, the schema-driven reader of
:mod:`adtally.sources.wire` runs inside ``mapInArrow``: Spark splits the
messages into partitions, Arrow carries them to Python a batch at a time, and
columns that only pass through (partition, offset, timestamps) are handed back
as the same Arrow arrays without being converted.  Give ``fields`` to decode
only what a job reads; Catalyst cannot prune through the Python step on its
own.  Encoding likewise uses ``to_avro``, or else the column-wise encoder of
:mod:`adtally.sources.wire_arrow`, a batch at a time.

Executors import this package, so ship it with the job (``--py-files``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.time import FIRST_MILLIS, LAST_MILLIS, datable
from adtally.schemas import Array, LogType, Optional, Record, spark_type
from adtally.sources.wire import (
    make_decoder,
    make_validator,
    selection_from_paths,
)

DEFAULT_PASSTHROUGH = ("kafka_partition", "kafka_offset")


def selected_type(t, select) -> T.DataType:
    """Spark type of wire type ``t`` under a reader selection."""
    if isinstance(t, Optional):
        return selected_type(t.inner, select)
    if isinstance(t, Array):
        return T.ArrayType(selected_type(t.item, select), True)
    if isinstance(t, Record):
        if select is True:
            return spark_type(t)
        return T.StructType(
            [T.StructField(n, selected_type(ft, select[n]), True) for n, ft in t.fields if n in select]
        )
    return spark_type(t)


def decoded_fields(record: Record, fields=None) -> list[T.StructField]:
    """Spark fields of the decoded columns for a field selection (all fields by default)."""
    sel = selection_from_paths(record, fields)
    return [T.StructField(n, selected_type(record.field_type(n), s), True) for n, s in sel.items()]


def _arrow_schema(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


_NATIVE: dict = {}


def native_avro_available(spark) -> bool:
    """Whether Spark's own ``from_avro`` (the spark-avro package) is loaded in this session."""
    key = id(spark)
    if key not in _NATIVE:
        try:
            from pyspark.sql.avro.functions import from_avro

            spark.range(0).select(from_avro(F.lit(b"\x00"), '"int"').alias("x")).schema
            _NATIVE[key] = True
        except Exception:
            _NATIVE[key] = False
    return _NATIVE[key]


def _decode_native(messages, record, fields, passthrough, reject_value):
    """Decode with ``from_avro`` in permissive mode, where an unreadable value gives a record of nulls.

    A datum is readable if its required ``time`` is set.

    Runs inside the JVM with code generation; used when the spark-avro package
    is on the classpath.  The same fields come out as from the Python codec.
    """
    from pyspark.sql.avro.functions import from_avro

    from adtally.sources.avro_json import avro_schema_json

    rec = from_avro(F.col("value"), avro_schema_json(record), {"mode": "PERMISSIVE"}).alias("__rec")
    decoded = messages.select(*passthrough, "value", rec)
    ok = F.col("__rec.time").isNotNull()
    sel = selection_from_paths(record, fields)

    def pick(prefix, t, select):
        if select is True:
            return F.col(prefix)
        inner = t.inner if isinstance(t, Optional) else t
        picked = F.struct(*[pick(f"{prefix}.{n}", inner.field_type(n), s).alias(n) for n, s in select.items()])
        return F.when(F.col(prefix).isNotNull(), picked)

    cols = [F.col(c) for c in passthrough]
    if reject_value:
        usable = ok & datable("__rec.time") if "time" in sel else ok
        cols.append(F.when(~usable, F.col("value")).alias("value"))
    cols.append(ok.alias("readable"))
    cols += [pick(f"__rec.{n}", record.field_type(n), s).alias(n) for n, s in sel.items()]
    return decoded.select(*cols)


def decode_log(
    messages: DataFrame,
    log_type: LogType | str,
    fields=None,
    passthrough=DEFAULT_PASSTHROUGH,
    reject_value: bool = False,
    engine: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Decode each message ``value`` as a datum of the log type's record.

    Output columns: ``passthrough``, ``readable`` (False for null, empty,
    truncated or malformed values) and the decoded ``fields`` (all by
    default; nested paths such as ``request.mediaid`` select sub-fields), null
    on unreadable rows.  With ``reject_value`` a ``value`` column keeps, for
    quarantine, the raw bytes of the rows that no report can use: unreadable ones
    and, if ``time`` is among the fields, those whose time has no calendar date.  Every input row gives
    one output row, so readable rows and rejects come from a single pass.

    ``engine`` is ``"native"`` (Spark's ``from_avro``), ``"python"`` (the
    package's codec in ``mapInArrow``) or ``"auto"``: native when the
    spark-avro package is loaded, else Python.  The source's splits are kept
    unless the caller gives a number of ``partitions`` to deal the messages to.
    """
    lt = LogType.parse(log_type) if isinstance(log_type, str) else log_type
    record = lt.record
    passthrough = list(passthrough)
    if engine == "native" or (engine == "auto" and native_avro_available(messages.sparkSession)):
        return _decode_native(messages, record, fields, passthrough, reject_value)
    out_fields = decoded_fields(record, fields)
    schema = T.StructType(
        [messages.schema[c] for c in passthrough]
        + ([T.StructField("value", T.BinaryType(), True)] if reject_value else [])
        + [T.StructField("readable", T.BooleanType(), True)]
        + out_fields
    )
    field_paths = None if fields is None else list(fields)

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        arrow_schema = _arrow_schema(schema)
        value_types = [arrow_schema.field(f.name).type for f in out_fields]
        decode = make_decoder(record, field_paths)
        width, names = len(out_fields), [f.name for f in out_fields]
        for batch in batches:
            values = batch.column(batch.num_columns - 1).to_pylist()
            cols = [[] for _ in range(width)]
            ok = []
            for v in values:
                r = decode(v)
                if r is None:
                    ok.append(False)
                    for c in cols:
                        c.append(None)
                else:
                    ok.append(True)
                    for c, x in zip(cols, r):
                        c.append(x)
            flags = pa.array(ok, pa.bool_())
            decoded = [pa.array(c, type=t) for c, t in zip(cols, value_types)]
            arrays = [batch.column(i) for i in range(len(passthrough))]
            if reject_value:
                raw, usable = batch.column(len(passthrough)), flags
                if "time" in names:
                    time = decoded[names.index("time")]
                    dated = pc.and_(pc.greater_equal(time, FIRST_MILLIS), pc.less_equal(time, LAST_MILLIS))
                    usable = pc.and_(flags, pc.fill_null(dated, False))
                arrays.append(pc.if_else(usable, pa.scalar(None, raw.type), raw))
            arrays += [flags, *decoded]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    source = messages.select(*passthrough, "value")
    return (source.repartition(partitions) if partitions else source).mapInArrow(run, schema)


def readable_rows(decoded: DataFrame, passthrough=()) -> DataFrame:
    """The readable side of :func:`decode_log`, without the flag (and chosen passthrough columns)."""
    drop = [c for c in DEFAULT_PASSTHROUGH if c in decoded.columns and c not in passthrough]
    return decoded.where(F.col("readable")).drop("readable", *drop)


def reportable() -> Column:
    """Whether a report can use a row of :func:`decode_log`: its message is readable and its time has a calendar date."""
    return F.col("readable") & datable("time")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The messages that no report can use: where they came from, their bytes and why.

    ``decoded`` comes from :func:`decode_log` with ``reject_value`` and its origin passed through.
    """
    return decoded.where(~reportable()).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", F.length("value").alias("value_bytes"), "value",
        F.when(F.col("readable"), "undatable").otherwise("unreadable").alias("reason"),
    )


def _native_records() -> dict[LogType, Column]:
    """Each log's record read by ``from_avro`` where the message is of its topic; a null record where it is unreadable."""
    from pyspark.sql.avro.functions import from_avro

    from adtally.sources.avro_json import avro_schema_json

    records = {}
    for lt in LogType:
        record = from_avro(F.col("value"), avro_schema_json(lt.record), {"mode": "PERMISSIVE"})
        records[lt] = F.when((F.col("topic") == lt.topic) & record["time"].isNotNull(), record)
    return records


def _rejected_value() -> Column:
    return F.when(~F.col("readable"), F.col("value")).alias("value")


def flag_readable(messages: DataFrame, passthrough=None, value: str = "all", engine: str = "auto") -> DataFrame:
    """Add ``readable``: whether each message is one complete datum of its topic's record.

    The check walks the datum without building values.  Messages of topics
    no log type reads are unreadable.  ``value`` chooses which bytes come back
    from the Python workers: ``"all"``, ``"rejects"`` (only unreadable
    messages keep theirs) or ``"none"`` (the column is dropped), so jobs that
    need only counts or the quarantine do not ship every payload back.
    """
    if value not in ("all", "rejects", "none"):
        raise ValueError("value must be 'all', 'rejects' or 'none'")
    passthrough = list(passthrough or [c for c in messages.columns])
    cols = [c for c in passthrough if c not in ("topic", "value")]
    if engine == "native" or (engine == "auto" and native_avro_available(messages.sparkSession)):
        readable = reduce(lambda a, b: a | b, [record.isNotNull() for record in _native_records().values()])
        flagged = messages.select(*cols, "topic", "value", readable.alias("readable"))
        kept = {"all": [F.col("value")], "rejects": [_rejected_value()], "none": []}[value]
        return flagged.select(*cols, "topic", *kept, "readable")
    out_fields = [messages.schema[c] for c in cols] + [messages.schema["topic"]]
    if value != "none":
        out_fields.append(messages.schema["value"])
    schema = T.StructType(out_fields + [T.StructField("readable", T.BooleanType(), True)])

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        arrow_schema = _arrow_schema(schema)
        checks = {lt.topic: make_validator(lt.record) for lt in LogType}
        for batch in batches:
            n = len(cols)
            topics = batch.column(n).to_pylist()
            raw = batch.column(n + 1)
            ok = []
            for topic, v in zip(topics, raw.to_pylist()):
                check = checks.get(topic)
                ok.append(bool(check is not None and check(v)))
            flags = pa.array(ok, pa.bool_())
            arrays = [batch.column(i) for i in range(n + 1)]
            if value == "all":
                arrays.append(raw)
            elif value == "rejects":
                arrays.append(pc.if_else(flags, pa.scalar(None, raw.type), raw))
            arrays.append(flags)
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return messages.select(*cols, "topic", "value").mapInArrow(run, schema)


def decode_topics(
    messages: DataFrame, passthrough=("topic",) + DEFAULT_PASSTHROUGH, reject_value: bool = False, engine: str = "auto"
) -> DataFrame:
    """Decode messages of every topic in one pass.

    Output: ``passthrough``, ``readable``, and one struct column per log table
    (``media_bids``, ``dsp_bids``, ...), set only on that topic's readable rows.
    With ``reject_value`` a ``value`` column keeps the bytes of unreadable rows.
    """
    passthrough = list(passthrough)
    if "topic" not in passthrough:
        passthrough = ["topic"] + passthrough
    logs = list(LogType)
    if engine == "native" or (engine == "auto" and native_avro_available(messages.sparkSession)):
        records = messages.select(*passthrough, "value", *[r.alias(lt.table) for lt, r in _native_records().items()])
        readable = reduce(lambda a, b: a | b, [F.col(lt.table).isNotNull() for lt in logs])
        records = records.withColumn("readable", readable)
        return records.select(
            *passthrough, *([_rejected_value()] if reject_value else []), "readable", *[lt.table for lt in logs]
        )
    struct_fields = [T.StructField(lt.table, spark_type(lt.record), True) for lt in logs]
    schema = T.StructType(
        [messages.schema[c] for c in passthrough]
        + ([T.StructField("value", T.BinaryType(), True)] if reject_value else [])
        + [T.StructField("readable", T.BooleanType(), True)]
        + struct_fields
    )
    topic_pos = passthrough.index("topic")

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        arrow_schema = _arrow_schema(schema)
        types = [arrow_schema.field(lt.table).type for lt in logs]
        decoders = {lt.topic: (i, make_decoder(lt.record)) for i, lt in enumerate(logs)}
        for batch in batches:
            topics = batch.column(topic_pos).to_pylist()
            values = batch.column(len(passthrough)).to_pylist()
            cols = [[None] * len(values) for _ in logs]
            ok = []
            for row, (topic, v) in enumerate(zip(topics, values)):
                hit = decoders.get(topic)
                r = hit[1](v) if hit is not None else None
                ok.append(r is not None)
                if r is not None:
                    cols[hit[0]][row] = r
            flags = pa.array(ok, pa.bool_())
            arrays = [batch.column(i) for i in range(len(passthrough))]
            if reject_value:
                raw = batch.column(len(passthrough))
                arrays.append(pc.if_else(flags, pa.scalar(None, raw.type), raw))
            arrays.append(flags)
            arrays += [pa.array(c, type=t) for c, t in zip(cols, types)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return messages.select(*passthrough, "value").mapInArrow(run, schema)


def _encode_native(rows: DataFrame, record: Record, keep: list[str]) -> DataFrame:
    """Encode with ``to_avro``, inside the JVM; rows that it would refuse are told apart first."""
    from pyspark.sql.avro.functions import to_avro

    from adtally.sources.avro_json import avro_schema_json

    datum = to_avro(F.struct(*record.names), avro_schema_json(record))
    missing = first_null_required(record)
    return rows.select(*keep, F.when(missing.isNull(), datum).alias("value"), missing.alias("missing"))


def encode_log(rows: DataFrame, log_type: LogType | str, keep=(), engine: str = "auto") -> DataFrame:
    """Encode decoded log rows back into bare datums.

    Output: ``keep`` columns, ``value`` (null when a required field is null)
    and ``missing``, the first required field found null.  Extra columns of
    ``rows`` that are not in the record are ignored.  ``engine`` is ``"native"``
    (Spark's ``to_avro``), ``"python"`` (batches encoded a column at a time with
    Arrow and numpy kernels, :mod:`adtally.sources.wire_arrow`) or ``"auto"``:
    native when the spark-avro package is loaded, else Python.
    """
    lt = LogType.parse(log_type) if isinstance(log_type, str) else log_type
    record = lt.record
    keep = list(keep)
    if engine == "native" or (engine == "auto" and native_avro_available(rows.sparkSession)):
        return _encode_native(rows, record, keep)
    schema = T.StructType(
        [rows.schema[c] for c in keep]
        + [T.StructField("value", T.BinaryType(), True), T.StructField("missing", T.StringType(), True)]
    )
    names = record.names
    # Work on a struct of the record's fields so that kept columns may share names with them.
    packed = rows.select(*keep, F.struct(*[F.col(n) for n in names]).alias("__record"))

    def run(batches):
        import pyarrow as pa

        arrow_schema = _arrow_schema(schema)
        from adtally.sources.wire_arrow import encode_batch

        for batch in batches:
            values, missing = encode_batch(batch.column(len(keep)), record)
            arrays = [batch.column(i) for i in range(len(keep))]
            arrays += [values.cast(arrow_schema.field("value").type), missing.cast(arrow_schema.field("missing").type)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return packed.mapInArrow(run, schema)


def _first_missing(value: Column, kind, path: str) -> Column:
    """The path of the first null that an encoder would refuse at or inside ``value``, else null."""
    if isinstance(kind, Optional):
        return F.when(value.isNotNull(), _first_missing(value, kind.inner, path))
    found = [F.when(value.isNull(), F.lit(path))]
    if isinstance(kind, Record):
        found += [_first_missing(value[name], field, f"{path}.{name}") for name, field in kind.fields]
    elif isinstance(kind, Array):
        items = F.transform(value, lambda item: _first_missing(item, kind.item, f"{path}[]"))
        found.append(F.get(F.filter(items, lambda item: item.isNotNull()), F.lit(0)))
    return F.coalesce(*found)


def first_null_required(record: Record) -> Column:
    """The first required field of ``record`` that is null in a row with its columns; null if the row can be encoded."""
    return F.coalesce(*[_first_missing(F.col(name), kind, name) for name, kind in record.fields])

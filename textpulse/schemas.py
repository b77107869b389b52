"""Explicit schemas for the tables that jobs read and write. Schema inference is not used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_MAP = MapType(STRING, STRING)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


POST_ID = record(id=STRING)
POST = record(id=STRING, title=STRING, selftext=STRING)
CRAWLED_POST = record(
    POST,
    shard=STRING,
    created_utc=LONG,
    retrieved_on=LONG,
    community=STRING,
    author=STRING,
    votes=LONG,
    num_comments=LONG,
)
CRAWLED_COMMENT = record(
    id=STRING,
    post_id=STRING,
    parent_id=STRING,
    body=STRING,
    created_utc=LONG,
    retrieved_on=LONG,
    author=STRING,
    votes=LONG,
)
MESSAGE = record(
    message_id=LONG, publish_time=TIMESTAMP, payload=BINARY, attributes=STRING_MAP
)

ENTITY = record(
    name=STRING,
    salience=DOUBLE,
    magnitude=DOUBLE,
    score=DOUBLE,
    wikipedia=STRING,
    mid=STRING,
)
ENTITIES = ArrayType(ENTITY)
RESULT = record(id=STRING, score=DOUBLE, magnitude=DOUBLE, entity=ENTITIES)
STORED_RESULT = record(RESULT, insert_id=LONG, loaded_at=TIMESTAMP)

REJECTED_POST = record(
    id=STRING, payload=STRING, reason=STRING, error=STRING, attempts=INT
)
REJECTED_MESSAGE = record(
    message_id=LONG, publish_time=TIMESTAMP, payload=BINARY, reason=STRING
)

MODEL_SENTIMENT = record(score=FLOAT, magnitude=FLOAT)
MODEL_ENTITY = record(
    name=STRING,
    kind=STRING,
    salience=FLOAT,
    sentiment=MODEL_SENTIMENT,
    metadata=STRING_MAP,
)
MODEL_CALL = record(
    call_id=LONG,
    post_id=STRING,
    analysis=STRING,
    attempt=INT,
    called_at=TIMESTAMP,
    latency_ms=INT,
    status=STRING,
    error_text=STRING,
    lang=STRING,
    sentiment=MODEL_SENTIMENT,
    entities=ArrayType(MODEL_ENTITY),
)

LEXICON = record(term=STRING, valence=INT, negator=BOOLEAN)
LEXICON_EDIT = record(term=STRING, valence=INT)
ENTITY_ALIAS = record(phrase=STRING, entity_name=STRING)
CATALOG_ENTRY = record(entity_name=STRING, kind=STRING, metadata=STRING_MAP)
STOPWORD = record(lang=STRING, stopword=STRING)

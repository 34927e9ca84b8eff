"""Schemas for all inputs: source records, raw documents and warehouse tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def fields(names: str, data_type: DataType = STRING) -> dict[str, DataType]:
    """Map each whitespace-separated field name to ``data_type``."""
    return dict.fromkeys(names.split(), data_type)


def record(
    *parts: StructType | dict[str, DataType], **extra_fields: DataType
) -> StructType:
    """Build a struct by merging the fields of ``parts`` and then ``extra_fields``, in order."""
    merged: dict[str, DataType] = {}
    for part in (*parts, extra_fields):
        merged |= (
            {field.name: field.dataType for field in part}
            if isinstance(part, StructType)
            else part
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


LABEL_TASKS = ("sentiment", "emotion", "topic", "entity")
POST_COUNTS = ("retweet_count", "reply_count", "like_count", "quote_count")
# The same counts, ordered by importance.
ENGAGEMENT_COUNTS = ("like_count", "retweet_count", "reply_count", "quote_count")
USER_COUNTS = ("followers_count", "following_count", "tweet_count", "listed_count")

# Envelope columns shared by all raw records.
RAW_ID = "_id"
PAYLOAD = "_airbyte_data"
PAYLOAD_HASH = "_airbyte_data_hash"
LANDED_AT = "_airbyte_emitted_at"

# A value's location in the raw data: envelope ID and array position. Later records sort higher.
RAW_LOCATION = record(raw_id=STRING, position=INT)


def envelope_schema(payload_type: DataType, **metadata_fields: DataType) -> StructType:
    return record(
        {RAW_ID: STRING},
        metadata_fields,
        {PAYLOAD: payload_type, PAYLOAD_HASH: STRING, LANDED_AT: STRING},
    )


# The 87 columns of the CSV export, in file order. The last 30 describe a reposted and a quoted post.
_EMBEDDED_POST = """status_id text created_at source favorite_count retweet_count user_id screen_name name
    followers_count friends_count statuses_count location description verified"""
EXPORT_ROW = record(
    fields("status_id user_id created_at lang text"),
    fields("retweet_count favorite_count", INT),
    fields("name screen_name description"),
    fields("followers_count friends_count statuses_count listed_count", INT),
    fields("mentions_user_id mentions_screen_name urls_url hashtags"),
    fields("reply_to_status_id reply_to_user_id reply_to_screen_name"),
    fields("source location account_created_at account_lang"),
    fields("display_text_width favourites_count", INT),
    fields("is_quote is_retweet protected verified", BOOLEAN),
    fields("status_url url urls_expanded_url urls_t.co"),
    fields("media_type media_url media_expanded_url media_t.co"),
    fields("ext_media_url ext_media_expanded_url ext_media_t.co"),
    fields(
        "profile_url profile_expanded_url profile_image_url profile_banner_url profile_background_url"
    ),
    fields("place_name place_full_name place_type place_url country country_code"),
    fields("geo_coords coords_coords bbox_coords ext_media_type"),
    {
        f"{prefix}_{name}": STRING
        for prefix in ("retweet", "quoted")
        for name in _EMBEDDED_POST.split()
    },
)

# One page of results from the search API.
_SPAN = fields("start end", INT)
_SUBJECT = record(fields("id name description"))
_API_ENTITIES = record(
    annotations=ArrayType(
        record(_SPAN, probability=DOUBLE, type=STRING, normalized_text=STRING)
    ),
    cashtags=ArrayType(record(_SPAN, tag=STRING)),
    hashtags=ArrayType(record(_SPAN, tag=STRING)),
    mentions=ArrayType(record(_SPAN, fields("username id"))),
    urls=ArrayType(
        record(
            _SPAN,
            fields("url expanded_url display_url unwound_url title description"),
            status=INT,
            media_key=STRING,
            images=ArrayType(record(url=STRING, width=INT, height=INT)),
        )
    ),
)
_API_POST = record(
    fields("id author_id created_at lang text"),
    edit_history_tweet_ids=ArrayType(STRING),
    public_metrics=record(dict.fromkeys(POST_COUNTS, INT), impression_count=INT),
    context_annotations=ArrayType(record(domain=_SUBJECT, entity=_SUBJECT)),
    entities=_API_ENTITIES,
    geo=record(coordinates=record(type=STRING, coordinates=ArrayType(DOUBLE))),
    place_id=STRING,
    withheld=record(copyright=BOOLEAN, country_codes=ArrayType(STRING)),
)
_API_USER = record(
    fields("id name username description location"),
    public_metrics=record(dict.fromkeys(USER_COUNTS, INT)),
)
_API_PLACE = record(
    fields("country country_code full_name"),
    geo=record(type=STRING, bbox=ArrayType(DOUBLE)),
)
API_PAGE = record(
    data=ArrayType(_API_POST),
    includes=record(users=ArrayType(_API_USER), places=ArrayType(_API_PLACE)),
)

# A record from a schemaless source: maps the name of each populated field to its string value.
NAMED_FIELDS = MapType(STRING, STRING)

# Star schema: posts are the fact table, users join on user_id and the five child tables join on tweet_id.
CLEAN_POST = record(
    fields("tweet_id source search_query user_id created_at language text"),
    dict.fromkeys(POST_COUNTS, INT),
)
TYPED_POST = record(CLEAN_POST, created_at=TIME)
LABELLED_POST = record(TYPED_POST, dict.fromkeys(LABEL_TASKS, STRING))
USER = record(
    fields("user_id name username description"), dict.fromkeys(USER_COUNTS, INT)
)
CHILD_SCHEMAS = {
    "mentions": record(fields("tweet_id user_id username")),
    "hashtags": record(fields("tweet_id tag")),
    "urls": record(fields("tweet_id display_url")),
    "annotations": record(fields("tweet_id type annotation")),
    "context_annotations": record(fields("tweet_id domain entity")),
}
STAR_SCHEMAS = {"tweets": LABELLED_POST, "users": USER, **CHILD_SCHEMAS}

INPUT_SCHEMAS = {
    "search_configs": record(fields("collection_name search_query")),
    "label_lexicon": record(fields("task label token"), weight=INT),
    "source_records": record(
        record_id=LONG, sync_no=INT, source_format=STRING, body=STRING
    ),
    "source_files": record(
        {"file_id": LONG}, fields("source file_format collection_name content")
    ),
    "themed_posts": record(
        {"row_id": LONG}, fields("tweet_id search_query text sentiment")
    ),
    "raw_dataset_rows": envelope_schema(EXPORT_ROW, collection_name=STRING),
    "raw_api_pages": envelope_schema(API_PAGE),
    "raw_named_fields": envelope_schema(NAMED_FIELDS, collection_name=STRING),
    **{f"wh_{name}": schema for name, schema in STAR_SCHEMAS.items()},
}


class SchemaMismatchError(ValueError):
    """Raised when an expected input field is missing or has the wrong type."""


def _diff_schemas(actual: DataType, expected: DataType, path: str) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _diff_schemas(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _diff_schemas(actual.elementType, expected.elementType, f"{path}[]")
    elif actual != expected:
        yield f"{path} is {actual.typeName()}, not {expected.typeName()}"


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise if any expected field, including nested ones, is missing or has the wrong type. Allow extra fields."""
    differences = list(_diff_schemas(df.schema, expected, ""))
    if differences:
        raise SchemaMismatchError("; ".join(differences))

"""Shared table schemas."""

from pyspark.sql import types as T

ELEMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
ELEMENTS = T.ArrayType(ELEMENT)

IMAGE = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("master", T.BooleanType()),
])
IMAGES = T.ArrayType(IMAGE)

NODE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
])
NODES = T.ArrayType(NODE)

ELEMENTS_DDL = "array<struct<name:string,value:string>>"
IMAGES_DDL = "array<struct<uri:string,crop:string,size:int,master:boolean>>"

# Entity variants known to the catalogue.
VARIANTS = ("BOOK", "COLLECTION", "DATA_SET", "ENTITY", "FILE", "ITEM",
            "NEWSPAPER_PAGE", "PAPER", "UNKNOWN")

# Columns of a normalised entity, in output order.
ENTITY_FIELDS = [
    "sink_id", "source_id", "source_uri", "parent_sink_id",
    "container_sink_id", "container_name", "variant", "media_type",
    "full_text", "elements", "images",
]

_resp = [
    T.StructField("harvest_key", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def _response(id_col: str, extra=()) -> T.StructType:
    return T.StructType([T.StructField(id_col, T.LongType())] + list(extra) + _resp)


TABLES = {
    "book_pages": _response("page_id"),
    "library_pages": _response("page_id"),
    "library_docs": _response("response_id"),
    "dataset_docs": _response("response_id"),
    "oai_pages": _response("page_id", [T.StructField("verb", T.StringType())]),
    "newspaper_manifests": _response("manifest_id"),
    "newspaper_docs": _response("response_id"),
    "harvest_runs": T.StructType([
        T.StructField("harvest_key", T.StringType()),
        T.StructField("service_key", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("max_entities", T.LongType()),
        T.StructField("threads", T.IntegerType()),
        T.StructField("throttle_ms", T.IntegerType()),
    ]),
    "attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("harvest_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("sink_id", T.StringType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("err_stage", T.StringType()),
        T.StructField("err_kind", T.StringType()),
        T.StructField("err_message", T.StringType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("http_uri", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("request_body", T.StringType()),
        T.StructField("response_body", T.StringType()),
    ]),
    "run_log": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("harvest_key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("message", T.StringType()),
    ]),
    "catalog": T.StructType([
        T.StructField("sink_id", T.StringType()),
        T.StructField("service_key", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("parent_sink_id", T.StringType()),
        T.StructField("container_sink_id", T.StringType()),
        T.StructField("container_name", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("elements", ELEMENTS),
        T.StructField("images", IMAGES),
        T.StructField("harvest_key", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
}

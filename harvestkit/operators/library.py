"""Library detail responses to ITEM, FILE, COLLECTION and ENTITY entities.

A library feed mixes items, collections and agents. :func:`route_by_class`
tags each response once; :func:`normalize_library` then builds every entity
column as one ``when`` chain over the three shapes, so the whole feed is
normalised in a single pass of built-in expressions (no shuffle, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.columns import computed_once
from harvestkit.functions.elements import element, empty_images, master_image
from harvestkit.functions.text import is_blank
from harvestkit.functions.variants import is_json_integer, json_type, string_at
from harvestkit.operators.entities import broken_rules, entity_columns, sink_id_for
from harvestkit.schemas import ELEMENTS_DDL, IMAGES_DDL

LIBRARY_LABEL = "Digital Special Collections"

# An access system with this name marks a collection as shown in the library's
# own digital collections, which is when it gets the service element.
ACCESS_SYSTEM_LABEL = "Digital Library"

CLASSES = {"Item": "item", "Collection": "collection", "Agent": "agent"}

def _v():
    return F.col("_v")


def parse_library_docs(docs: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed body), ``class``, ``route`` and ``reason`` to each response.

    ``route`` is item, collection or agent for a status-200 JSON object whose
    ``class`` is exactly Item, Collection or Agent, else ``error`` with
    ``reason`` http <status>, bad json or unknown class <class>.
    """
    v = F.try_parse_json("body")
    cls = string_at(_v(), "$.class")
    is_object = F.schema_of_variant(_v()).startswith("OBJECT")
    route = F.when(F.col("status") != 200, "error").when(~F.coalesce(is_object, F.lit(False)), "error")
    for name, r in CLASSES.items():
        route = route.when(cls == name, r)
    route = route.otherwise("error")
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string")))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad json"))
              .when(~cls.isin(*CLASSES) | cls.isNull(),
                    F.concat(F.lit("unknown class "), F.coalesce(cls, F.lit("")))))
    return (computed_once(docs, "_v", F.when(F.col("status") == 200, v))
            .withColumn("class", cls).withColumn("route", route).withColumn("reason", reason))


def _base_elements() -> Column:
    """Non-blank ``elements[]`` entries, name and value untrimmed."""
    arr = F.try_variant_get(_v(), "$.elements", "array<struct<name:string,value:string>>")
    return F.filter(F.coalesce(arr, F.array().cast(ELEMENTS_DDL)),
                    lambda e: e["name"].isNotNull() & e["value"].isNotNull() & ~is_blank(e["value"]))


def access_images() -> Column:
    """The master image of ``access_master_image`` when it is a JSON object."""
    is_obj = json_type(_v(), "$.access_master_image").startswith("OBJECT")
    uri = F.coalesce(string_at(_v(), "$.access_master_image.object_uri"), F.lit(""))
    return F.when(F.coalesce(is_obj, F.lit(False)), F.array(master_image(uri))).otherwise(empty_images())


def container_of_item() -> Column:
    """``dls-`` plus the collection id in ``collection_uri``, else null."""
    found = F.regexp_extract(F.coalesce(string_at(_v(), "$.collection_uri"), F.lit("")),
                             r"/collections/([a-f0-9-]+)", 1)
    return F.when(found != "", F.concat(F.lit("dls-"), found))


def parent_of_collection() -> Column:
    pid = string_at(_v(), "$.parent.id")
    return F.when(pid.isNotNull(), F.concat(F.lit("dls-"), pid))


def container_name_of_collection() -> Column:
    return F.coalesce(string_at(_v(), "$.repository_title"), F.lit(""))


def _item(label: str) -> dict:
    sid = string_at(_v(), "$.id")
    variant = F.when(F.lower(string_at(_v(), "$.variant")) == "file", "FILE").otherwise("ITEM")
    return dict(
        sink_id=sink_id_for("library", F.lit(""), sid), source_id=sid,
        source_uri=string_at(_v(), "$.public_uri"), variant=variant,
        elements=F.concat(_base_elements(), F.array(element("service", F.lit(label)))),
        images=access_images(), container_sink_id=container_of_item(),
        full_text=F.coalesce(string_at(_v(), "$.full_text"), F.lit("")),
        extra_broken=F.array().cast("array<string>"))


def _upper_first(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, F.lit(2), F.length(c)))


def _collection(label: str, access_label: str) -> dict:
    sid = string_at(_v(), "$.id")
    rtypes = F.try_variant_get(_v(), "$.resource_types", "array<string>")
    systems = F.try_variant_get(_v(), "$.access_systems", "array<string>")
    renamed = [("access_uri", "accessURI"), ("external_id", "externalID"),
               ("physical_collection_uri", "physicalCollectionURI"),
               ("repository_title", "repositoryTitle")]
    parts = [_base_elements()]
    for key, name in renamed:
        val = string_at(_v(), f"$.{key}")
        parts.append(F.when(val.isNotNull() & ~is_blank(val), F.array(element(name, val)))
                     .otherwise(F.array().cast(ELEMENTS_DDL)))
    parts.append(F.transform(F.filter(F.coalesce(rtypes, F.array().cast("array<string>")),
                                      lambda t: t.isNotNull() & (t != "")),
                             lambda t: element("resourceType", _upper_first(t))))
    parts.append(F.transform(F.filter(F.coalesce(systems, F.array().cast("array<string>")),
                                      lambda s: s.isNotNull()),
                             lambda s: element("accessSystem", s)))
    profile = string_at(_v(), "$.package_profile")
    parts.append(F.array(element("collectionStructure",
                                 F.when(profile == "Free-Form", "Digital Archives")
                                 .otherwise("Digitized Materials"))))
    shown = F.coalesce(F.array_contains(systems, access_label), F.lit(False))
    parts.append(F.when(shown, F.array(element("service", F.lit(label))))
                 .otherwise(F.array().cast(ELEMENTS_DDL)))
    extra = F.array_compact(F.array(F.when(rtypes.isNull(), F.lit("resource_types")),
                                    F.when(systems.isNull(), F.lit("access_systems"))))
    return dict(
        sink_id=sink_id_for("library", F.lit(""), sid), source_id=sid,
        source_uri=string_at(_v(), "$.public_uri"), variant=F.lit("COLLECTION"),
        elements=F.concat(*parts), images=access_images(),
        parent_sink_id=parent_of_collection(), container_name=container_name_of_collection(),
        extra_broken=extra)


def _agent(label: str) -> dict:
    int_id = is_json_integer(_v(), "$.id")
    sid = F.when(int_id, string_at(_v(), "$.id"))
    has_name = F.try_variant_get(_v(), "$.name", "variant").isNotNull()
    name = string_at(_v(), "$.name")
    desc = string_at(_v(), "$.description")
    parts = [F.array(element("service", F.lit(label))),
             F.when(has_name & name.isNotNull() & (name != ""), F.array(element("name", name)))
             .otherwise(F.array().cast(ELEMENTS_DDL)),
             F.when(has_name & desc.isNotNull() & (desc != ""), F.array(element("description", desc)))
             .otherwise(F.array().cast(ELEMENTS_DDL))]
    return dict(
        sink_id=sink_id_for("agent", F.lit(""), sid), source_id=sid,
        source_uri=F.col("uri"), variant=F.lit("ENTITY"), elements=F.concat(*parts),
        images=access_images(), extra_broken=F.array().cast("array<string>"))


_FIELDS = ["sink_id", "source_id", "source_uri", "variant", "elements", "images",
           "parent_sink_id", "container_sink_id", "container_name", "media_type", "full_text",
           "extra_broken"]


def normalize_library(routed: DataFrame, key: str = "library", label: str = LIBRARY_LABEL,
                      access_label: str = ACCESS_SYSTEM_LABEL) -> DataFrame:
    """Normalise routed library responses (see :func:`parse_library_docs`).

    Keeps the non-body input columns and adds the entity columns plus
    ``service_key``, ``broken`` (failed required fields or missing required
    arrays) and ``valid``. Rows routed to ``error`` have null entity fields
    and ``valid`` false.
    """
    shapes = {"item": _item(label), "collection": _collection(label, access_label),
              "agent": _agent(label)}
    merged = {}
    for f in _FIELDS:
        expr = None
        for r, shape in shapes.items():
            if f not in shape:
                continue
            expr = (F.when(F.col("route") == r, shape[f]) if expr is None
                    else expr.when(F.col("route") == r, shape[f]))
        merged[f] = expr
    cols = entity_columns(
        sink_id=merged["sink_id"], source_id=merged["source_id"], source_uri=merged["source_uri"],
        variant=merged["variant"],
        elements=F.coalesce(merged["elements"], F.array().cast(ELEMENTS_DDL)),
        images=F.coalesce(merged["images"], F.array().cast(IMAGES_DDL)),
        parent_sink_id=merged["parent_sink_id"], container_sink_id=merged["container_sink_id"],
        container_name=merged["container_name"], full_text=merged["full_text"])
    carry = [c for c in routed.columns if c not in ("_v", "body")]
    out = routed.select(*carry, F.lit(key).alias("service_key"), *cols,
                        F.coalesce(merged["extra_broken"], F.array().cast("array<string>")).alias("_extra"))
    rules = F.concat(broken_rules(F.col("service_key"), F.col("sink_id"), F.col("source_id")),
                     F.col("_extra"))
    return (out.withColumn("broken", F.when(F.col("route") == "error", F.array(F.col("reason")))
                           .otherwise(rules))
            .withColumn("valid", (F.col("route") != "error") & (F.size("broken") == 0))
            .drop("_extra"))


def filter_modified_since(df: DataFrame, since: Column, updated: Column, grain: str = "second") -> DataFrame:
    """Keep rows modified at or after ``since`` (truncated to ``grain``: second or day).

    Rows with no cursor (full run) or with a missing or unparsable
    modification time are kept. Truncation is done on UTC epoch values, so
    it does not depend on the session time zone.
    """
    unit = 86_400_000_000 if grain == "day" else 1_000_000
    def trunc(c):
        return F.floor(F.unix_micros(c) / F.lit(unit))
    keep = since.isNull() | updated.isNull() | (trunc(updated) >= trunc(since))
    return df.where(keep)


# ---- DuckDB statements over the landed tables, stating what the steps return ----

# Library responses with the body as JSON when it is a status-200 JSON object.
_LIBRARY_JSON = """(SELECT d.*,
  CASE WHEN status = 200 AND json_valid(body) THEN
    CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS j
  FROM library_docs d)"""

# Java white space: ASCII controls 9-13 and 28-31, the space and Unicode space
# separators other than the no-break ones.
_BLANK_RE = (r"^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
             r"\x{2028}\x{2029}\x{205F}\x{3000}]*$")

_IMAGES_SQL = """CASE WHEN json_type(j, '$.access_master_image') = 'OBJECT'
    THEN [{'uri': coalesce(json_extract_string(j, '$.access_master_image.object_uri'), ''), 'crop': 'FULL',
           'size': 0::INT, 'master': true}]
    ELSE []::STRUCT(uri VARCHAR, crop VARCHAR, size INT, master BOOLEAN)[] END"""

_BASE_ELEMENTS_SQL = f"""coalesce(list_filter(
    from_json(json_extract(j, '$.elements'), '[{{"name":"VARCHAR","value":"VARCHAR"}}]'),
    lambda e: e.name IS NOT NULL AND e.value IS NOT NULL AND NOT regexp_matches(e.value, '{_BLANK_RE}')),
    []::STRUCT(name VARCHAR, value VARCHAR)[])"""

_CONTAINER_SQL = """CASE WHEN regexp_extract(coalesce(json_extract_string(j, '$.collection_uri'), ''), '/collections/([a-f0-9-]+)', 1) <> ''
    THEN 'dls-' || regexp_extract(json_extract_string(j, '$.collection_uri'), '/collections/([a-f0-9-]+)', 1) END"""

ROUTE_BY_CLASS_SQL = f"""
SELECT response_id,
  CASE WHEN json_extract_string(j, '$.class') = 'Item' THEN 'item' WHEN json_extract_string(j, '$.class') = 'Collection' THEN 'collection'
       WHEN json_extract_string(j, '$.class') = 'Agent' THEN 'agent' ELSE 'error' END AS route,
  CASE WHEN status <> 200 THEN 'http ' || status
       WHEN j IS NULL THEN 'bad json'
       WHEN json_extract_string(j, '$.class') IS NULL OR json_extract_string(j, '$.class') NOT IN ('Item', 'Collection', 'Agent')
         THEN 'unknown class ' || coalesce(json_extract_string(j, '$.class'), '') END AS reason
FROM {_LIBRARY_JSON} p"""

DERIVE_HIERARCHY_LINKS_SQL = f"""
SELECT response_id, json_extract_string(j, '$.class') AS class,
  CASE WHEN json_extract_string(j, '$.class') = 'Collection' AND json_extract_string(j, '$.parent.id') IS NOT NULL
       THEN 'dls-' || (json_extract_string(j, '$.parent.id')) END AS parent_sink_id,
  CASE WHEN json_extract_string(j, '$.class') = 'Item' THEN {_CONTAINER_SQL} END AS container_sink_id,
  CASE WHEN json_extract_string(j, '$.class') = 'Collection' THEN coalesce(json_extract_string(j, '$.repository_title'), '') END AS container_name
FROM {_LIBRARY_JSON} p WHERE json_extract_string(j, '$.class') IN ('Item', 'Collection')"""

NORMALIZE_AGENTS_SQL = f"""
SELECT response_id, harvest_key, 'dls-entity-' || (json_extract_string(j, '$.id')) AS sink_id, json_extract_string(j, '$.id') AS source_id,
  uri AS source_uri, NULL::VARCHAR AS parent_sink_id, NULL::VARCHAR AS container_sink_id,
  NULL::VARCHAR AS container_name, 'ENTITY' AS variant, NULL::VARCHAR AS media_type,
  NULL::VARCHAR AS full_text,
  list_sort(list_distinct(list_filter([
    {{'name': 'service', 'value': 'Digital Special Collections'}},
    CASE WHEN json_exists(j, '$.name') AND coalesce(json_extract_string(j, '$.name'), '') <> ''
         THEN {{'name': 'name', 'value': json_extract_string(j, '$.name')}} END,
    CASE WHEN json_exists(j, '$.name') AND coalesce(json_extract_string(j, '$.description'), '') <> ''
         THEN {{'name': 'description', 'value': json_extract_string(j, '$.description')}} END], lambda x: x IS NOT NULL))) AS elements,
  {_IMAGES_SQL} AS images
FROM {_LIBRARY_JSON} p
WHERE json_extract_string(j, '$.class') = 'Agent' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')"""


def _items_sql(extra: str = "") -> str:
    return f"""
SELECT response_id, harvest_key, 'dls-' || json_extract_string(j, '$.id') AS sink_id,
  json_extract_string(j, '$.id') AS source_id, json_extract_string(j, '$.public_uri') AS source_uri,
  NULL::VARCHAR AS parent_sink_id, {_CONTAINER_SQL} AS container_sink_id,
  NULL::VARCHAR AS container_name,
  CASE WHEN lower(json_extract_string(j, '$.variant')) = 'file' THEN 'FILE' ELSE 'ITEM' END AS variant,
  NULL::VARCHAR AS media_type, coalesce(json_extract_string(j, '$.full_text'), '') AS full_text,
  list_sort(list_distinct(list_concat({_BASE_ELEMENTS_SQL},
    [{{'name': 'service', 'value': 'Digital Special Collections'}}]))) AS elements,
  {_IMAGES_SQL} AS images{extra}
FROM {_LIBRARY_JSON} p
WHERE json_extract_string(j, '$.class') = 'Item' AND coalesce(json_extract_string(j, '$.id'), '') <> ''"""


NORMALIZE_ITEMS_SQL = _items_sql()


def _optional_sql(key: str, name: str) -> str:
    return (f"CASE WHEN json_extract_string(j, '$.{key}') IS NOT NULL AND NOT regexp_matches("
            f"json_extract_string(j, '$.{key}'), '{_BLANK_RE}') THEN "
            f"[{{'name': '{name}', 'value': json_extract_string(j, '$.{key}')}}] ELSE [] END")


NORMALIZE_COLLECTIONS_SQL = f"""
WITH c AS (SELECT *,
    from_json(json_extract(j, '$.resource_types'), '["VARCHAR"]') AS rtypes,
    from_json(json_extract(j, '$.access_systems'), '["VARCHAR"]') AS systems
  FROM {_LIBRARY_JSON} p
  WHERE json_extract_string(j, '$.class') = 'Collection' AND coalesce(json_extract_string(j, '$.id'), '') <> ''
    AND json_type(j, '$.resource_types') = 'ARRAY' AND json_type(j, '$.access_systems') = 'ARRAY')
SELECT response_id, harvest_key, 'dls-' || json_extract_string(j, '$.id') AS sink_id,
  json_extract_string(j, '$.id') AS source_id, json_extract_string(j, '$.public_uri') AS source_uri,
  CASE WHEN json_extract_string(j, '$.parent.id') IS NOT NULL
       THEN 'dls-' || json_extract_string(j, '$.parent.id') END AS parent_sink_id,
  NULL::VARCHAR AS container_sink_id,
  coalesce(json_extract_string(j, '$.repository_title'), '') AS container_name,
  'COLLECTION' AS variant, NULL::VARCHAR AS media_type, NULL::VARCHAR AS full_text,
  list_sort(list_distinct(list_concat({_BASE_ELEMENTS_SQL},
    {_optional_sql('access_uri', 'accessURI')}, {_optional_sql('external_id', 'externalID')},
    {_optional_sql('physical_collection_uri', 'physicalCollectionURI')},
    {_optional_sql('repository_title', 'repositoryTitle')},
    list_transform(list_filter(rtypes, lambda t: t IS NOT NULL AND t <> ''),
                   lambda t: {{'name': 'resourceType', 'value': upper(left(t, 1)) || substr(t, 2)}}),
    list_transform(list_filter(systems, lambda t: t IS NOT NULL),
                   lambda t: {{'name': 'accessSystem', 'value': t}}),
    [{{'name': 'collectionStructure', 'value': CASE WHEN json_extract_string(j, '$.package_profile') = 'Free-Form'
        THEN 'Digital Archives' ELSE 'Digitized Materials' END}}],
    CASE WHEN list_contains(systems, 'Digital Library')
         THEN [{{'name': 'service', 'value': 'Digital Special Collections'}}] ELSE [] END))) AS elements,
  {_IMAGES_SQL} AS images
FROM c"""

# Identity of every routed library entity: the id (an integer one for agents).
_LIBRARY_IDS = f"""(SELECT response_id, harvest_key, j, json_extract_string(j, '$.class') AS cls,
  CASE WHEN json_extract_string(j, '$.class') <> 'Agent' THEN json_extract_string(j, '$.id')
       WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS sid
  FROM {_LIBRARY_JSON} p)"""

VALIDATE_LIBRARY_ENTITIES_SQL = f"""
SELECT response_id, coalesce(sid, '') <> '' AS valid,
  CASE WHEN coalesce(sid, '') = '' THEN ['sink_id', 'source_id'] ELSE []::VARCHAR[] END AS broken
FROM {_LIBRARY_IDS} i WHERE cls IN ('Item', 'Collection', 'Agent')"""

SPLIT_FAILURES_SQL = f"""
WITH g AS (SELECT harvest_key,
  coalesce(cls IN ('Item', 'Collection', 'Agent') AND coalesce(sid, '') <> ''
    AND (cls <> 'Collection' OR (json_type(j, '$.resource_types') = 'ARRAY'
                                 AND json_type(j, '$.access_systems') = 'ARRAY')), false) AS good
  FROM {_LIBRARY_IDS} i)
SELECT harvest_key, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS rejects
FROM g GROUP BY harvest_key"""

COLLECTION_SIZES_SQL = f"""
WITH one AS (SELECT * FROM ({_items_sql(", fetched_at")}) x
  QUALIFY row_number() OVER (PARTITION BY sink_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT container_sink_id, count(*) AS items, count(*) FILTER (WHERE variant = 'FILE') AS files,
       count(*) FILTER (WHERE full_text <> '') AS with_text
FROM one GROUP BY container_sink_id"""

FILTER_MODIFIED_SINCE_SQL = f"""
WITH s AS (SELECT * FROM harvest_runs
  QUALIFY row_number() OVER (PARTITION BY harvest_key ORDER BY requested_at DESC, max_entities DESC, threads DESC) = 1),
r AS (SELECT response_id, harvest_key,
    try_strptime(json_extract_string(j, '$.updated_at'), '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AS u
  FROM {_LIBRARY_JSON} p WHERE json_extract_string(j, '$.class') IN ('Item', 'Collection'))
SELECT r.response_id, r.harvest_key, timezone('UTC', r.u) AS updated_at
FROM r LEFT JOIN s USING (harvest_key)
WHERE s.since IS NULL OR r.u IS NULL OR r.u >= date_trunc('second', s.since AT TIME ZONE 'UTC')"""

# Quarantined library responses: the route error, else the broken identity fields
# and the missing arrays of a collection.
LIBRARY_REJECTS_SQL = f"""
WITH i AS (SELECT p.response_id, p.harvest_key, p.uri, p.status, p.j,
                  json_extract_string(p.j, '$.class') AS cls,
                  CASE WHEN json_extract_string(p.j, '$.class') <> 'Agent' THEN json_extract_string(p.j, '$.id')
                       WHEN json_type(p.j, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(p.j, '$.id')
                  END AS sid
           FROM {_LIBRARY_JSON} p),
r AS (SELECT response_id, harvest_key, uri,
  CASE WHEN status <> 200 THEN 'http ' || status
       WHEN j IS NULL THEN 'bad json'
       WHEN cls IS NULL OR cls NOT IN ('Item', 'Collection', 'Agent') THEN 'unknown class ' || coalesce(cls, '')
       ELSE concat_ws('; ',
         CASE WHEN coalesce(sid, '') = '' THEN 'sink_id' END,
         CASE WHEN coalesce(sid, '') = '' THEN 'source_id' END,
         CASE WHEN cls = 'Collection' AND coalesce(json_type(j, '$.resource_types'), '') <> 'ARRAY'
              THEN 'resource_types' END,
         CASE WHEN cls = 'Collection' AND coalesce(json_type(j, '$.access_systems'), '') <> 'ARRAY'
              THEN 'access_systems' END) END AS reason
  FROM i)
SELECT response_id, harvest_key, uri, reason FROM r WHERE reason <> ''"""

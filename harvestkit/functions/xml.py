"""Event-driven XML readers for OAI-PMH pages and newspaper page documents.

They run inside ``mapInArrow`` tasks, one page at a time, with the standard
library's expat parser: it keeps tag prefixes as written, gives all text of
unknown elements and reports malformed input per document, so a bad page
becomes a row with an error instead of failing the job. Document type
declarations are refused.
"""

from __future__ import annotations

from xml.parsers import expat


class _Refused(Exception):
    pass


def _parser():
    p = expat.ParserCreate()
    p.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)

    def refuse(*_):
        raise _Refused("document type declarations are not accepted")
    p.StartDoctypeDeclHandler = refuse
    p.EntityDeclHandler = refuse
    p.buffer_text = True
    return p


def local(name: str) -> str:
    return name.rsplit(":", 1)[-1]


class _Node:
    __slots__ = ("name", "attrs", "parts")

    def __init__(self, name, attrs):
        self.name = name
        self.attrs = attrs
        self.parts = []


def parse_oai_page(body: str) -> dict:
    """Read one OAI-PMH response.

    Returns ``ok`` (well-formed), ``error`` (parse error text), ``error_code``
    (``<error code>``), ``token`` (resumption token text, ``None`` when the
    element is absent), ``list_size`` (``completeListSize``) and ``items``:
    one dict per ``record`` or ``set`` with ``identifier``, ``datestamp``,
    ``set_spec`` (first), ``deleted``, ``spec``, ``name`` and ``nodes``
    (children of the element under ``metadata`` or ``setDescription``, as
    ``(qualified name, attributes, descendant text)``).
    """
    out = {"ok": False, "error": None, "error_code": None, "token": None,
           "list_size": None, "items": []}
    if body is None:
        out["error"] = "empty body"
        return out
    stack: list[str] = []
    item = None
    texts: list[list[str]] = []          # open text collectors
    field = None                         # header/set field being read
    container_depth = None               # depth of metadata/setDescription
    node_stack: list[_Node] = []
    token_parts = None

    def start(name, attrs):
        nonlocal item, field, container_depth, token_parts
        ln = local(name)
        depth = len(stack)
        stack.append(ln)
        if container_depth is not None and depth > container_depth:
            # depth container_depth+1 is the wrapper (e.g. dim:dim); +2 are nodes
            if depth == container_depth + 2:
                node_stack.append(_Node(name, dict(attrs)))
            elif depth > container_depth + 2 and node_stack:
                pass
            return
        if ln == "error" and depth == 1:
            out["error_code"] = attrs.get("code", "")
        elif ln in ("record", "set") and depth == 2:
            item = {"identifier": None, "datestamp": None, "set_spec": None, "deleted": False,
                    "spec": None, "name": None, "nodes": []}
        elif item is not None and ln == "header":
            item["deleted"] = attrs.get("status") == "deleted"
        elif item is not None and ln in ("metadata", "setDescription"):
            container_depth = depth
        elif item is not None and ln in ("identifier", "datestamp", "setSpec", "setName"):
            field = ln
            texts.append([])
        elif ln == "resumptionToken":
            token_parts = []
            size = attrs.get("completeListSize")
            if size is not None and size.strip().lstrip("-").isdigit():
                out["list_size"] = int(size.strip())

    def end(name):
        nonlocal item, field, container_depth, token_parts
        ln = stack.pop()
        depth = len(stack)
        if container_depth is not None:
            if depth == container_depth + 2 and node_stack:
                n = node_stack.pop()
                item["nodes"].append((n.name, n.attrs, "".join(n.parts)))
                return
            if depth > container_depth:
                return
            if depth == container_depth:
                container_depth = None
                return
        if field is not None and ln == field:
            value = "".join(texts.pop())
            if field == "identifier" and item["identifier"] is None:
                item["identifier"] = value
            elif field == "datestamp" and item["datestamp"] is None:
                item["datestamp"] = value
            elif field == "setSpec":
                if item["set_spec"] is None:
                    item["set_spec"] = value
                if item["spec"] is None:
                    item["spec"] = value
            elif field == "setName" and item["name"] is None:
                item["name"] = value
            field = None
        elif ln in ("record", "set") and depth == 2 and item is not None:
            out["items"].append(item)
            item = None
        elif ln == "resumptionToken" and token_parts is not None:
            out["token"] = "".join(token_parts)
            token_parts = None

    def chars(data):
        if node_stack:
            node_stack[-1].parts.append(data)
        elif texts:
            texts[-1].append(data)
        elif token_parts is not None:
            token_parts.append(data)

    p = _parser()
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(body, True)
        out["ok"] = True
    except (expat.ExpatError, _Refused, ValueError) as e:
        out["error"] = str(e)
        out["items"] = []
    return out


def manifest_links(body: str | None) -> list[str] | None:
    """Text of every ``link`` element of a manifest, or None if it isn't well-formed."""
    links: list[str] = []
    inside = False

    def start(name, attrs):
        nonlocal inside
        if local(name) == "link":
            inside = True
            links.append("")

    def end(name):
        nonlocal inside
        inside = inside and local(name) != "link"

    def chars(data):
        if inside:
            links[-1] += data

    p = _parser()
    p.StartElementHandler, p.EndElementHandler, p.CharacterDataHandler = start, end, chars
    try:
        p.Parse(body or "", True)
    except (expat.ExpatError, _Refused, ValueError):
        return None
    return links


# Paths read from a newspaper page document: output key -> (parent, element).
# A parent of None matches the element anywhere.
PAGE_PATHS = {
    "publication_title": ("PublicationMetadata", "PublicationTitle"),
    "document_date": ("DocumentMetadata", "DocumentDate"),
    "page_id": ("PageMetadata", "PageID"),
    "page_title": ("PageMetadata", "PageTitle"),
    "page_view_url": (None, "PageViewURL"),
    "prev_page_id": (None, "PagePrevPageID"),
    "next_page_id": (None, "PageNextPageID"),
    "page_text_html": (None, "PageTextHTML"),
}


def parse_newspaper_page(body: str) -> dict:
    """Text of the first match of each of :data:`PAGE_PATHS`, ``''`` when absent.

    Also returns ``ok`` and ``error``: a body that is not exactly one
    well-formed document is not ok.
    """
    out = {k: "" for k in PAGE_PATHS}
    out["ok"] = False
    out["error"] = None
    if body is None:
        out["error"] = "empty body"
        return out
    found = set()
    stack: list[str] = []
    open_keys: list[tuple[str, int, list[str]]] = []

    def start(name, attrs):
        ln = local(name)
        parent = stack[-1] if stack else None
        stack.append(ln)
        for key, (par, el) in PAGE_PATHS.items():
            if key in found or ln != el:
                continue
            if par is None or par == parent:
                found.add(key)
                open_keys.append((key, len(stack), []))

    def end(name):
        depth = len(stack)
        stack.pop()
        while open_keys and open_keys[-1][1] == depth:
            key, _, parts = open_keys.pop()
            out[key] = "".join(parts)

    def chars(data):
        for _, _, parts in open_keys:
            parts.append(data)

    p = _parser()
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(body, True)
        out["ok"] = True
    except (expat.ExpatError, _Refused, ValueError) as e:
        out = {k: "" for k in PAGE_PATHS}
        out["ok"] = False
        out["error"] = str(e)
    return out

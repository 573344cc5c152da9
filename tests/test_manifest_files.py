"""Manifests landed as files: the links that a parser of whole files finds, however Spark splits the files."""

import pytest

from harvestkit.functions.xml import manifest_links
from harvestkit.sources.manifests import scan_manifest_files

LINKS = "".join(f"<link>https://n.example/?a=d&amp;d=P{i % 700}.{i}</link>" for i in range(900))
# made up for the test, many of them broken on purpose
BODIES = {
    "large": f"<xml><info>made 1 &lt; 2</info>{LINKS}<info>end</info></xml>\n",
    "lines": '<?xml version="1.0" encoding="UTF-8"?>\n<xml>\n  <info/>\n  <link> A </link>\r\n  <link>é&quot;&amp;lt;</link>\n</xml>\n\n',
    "no_links": "<xml><info>none</info></xml>",
    "empty_links": "<xml><link></link><link/><link>z</link></xml>",
    "comment": f"<xml><!-- <link>no</link> -->{LINKS}</xml>",
    "cdata": "<xml><link><![CDATA[a</link>&b]]></link><link k='v'>c</link><link>&#38;</link></xml>",
    "returns": "<xml><link>a\r\nb</link></xml>",
    "empty": "",
    "cut_in_link": f"<xml>{LINKS}<link>https://n.exa",
    "cut_after_link": f"<xml>{LINKS}",
    "unclosed": "<xml><link>a<link>b</link></xml>",
    "two_roots": "<xml><link>a</link></xml><xml><link>b</link></xml>",
    "late_root": "<link>a</link><xml><link>b</link></xml>",
    "no_root": "<link>a</link></xml>",
    "entity": "<xml><link>a&b</link></xml>",
    "after_end": "<xml><link>a</link></xml> more",
}


@pytest.mark.parametrize("split", ["700", "5000", "128m"])
def test_links_equal_those_of_whole_files(spark, tmp_path, split):
    for name, body in BODIES.items():
        (tmp_path / f"{name}.xml").write_bytes(body.encode())
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in usual:
        spark.conf.set(k, split if k.endswith("PartitionBytes") else "0")
    try:
        links, fatal = scan_manifest_files(spark, str(tmp_path))
        rows = sorted(links.collect(), key=lambda r: (r.file, r.place))
        failed = {r.file.split("/")[-1][:-4]: r.reason.split()[0] for r in fatal.collect()}
        if split == "5000":  # the largest file alone is read by several tasks
            assert links.where("file like '%/large.xml'").selectExpr("spark_partition_id() as p").distinct().count() > 3
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    got = {}
    for r in rows:
        got.setdefault(r.file.split("/")[-1][:-4], []).append(r.link)
    assert "empty" not in got and "empty" not in failed  # Spark's readers skip files of zero bytes
    for name, body in ((n, b) for n, b in BODIES.items() if b):
        want = manifest_links(body) if body.rstrip().endswith("</xml>") else None
        assert got.get(name, []) == (want or []), name
        assert failed.get(name) == (None if want is not None else "malformed" if body.rstrip().endswith("</xml>") else "unfinished"), name

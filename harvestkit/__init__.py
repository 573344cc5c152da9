"""harvestkit: harvest and normalise catalogue metadata with Spark.

Landed HTTP responses of catalogue services (paged JSON listings, OAI-PMH
pages, XML manifests and detail payloads) become one entity table with stable
sink keys, repeatable key-value elements, images and full text, which is then
upserted into a catalogue. Every run is accounted for from its attempt log and
run events.

Sub-packages:

* ``sources``    read landed tables and turn listing pages into rows
* ``functions``  column expressions and small per-row helpers
* ``operators``  DataFrame -> DataFrame steps (normalisers, accounting, sinks)
* ``plans``      whole jobs that read tables under a root folder
* ``streaming``  incremental harvests and live run status
"""

__all__ = ["schemas"]

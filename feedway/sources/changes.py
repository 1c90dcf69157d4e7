"""Changes of a service as a stream whose offset is each entity's delta link.

Every micro-batch polls each entity once, on an executor of its own, from the link that the poll
before returned.  The stream's checkpoint holds the links of a batch before it runs: a batch that
fails or is cut off asks the same links again after a restart.  A service answers with all changes
since then, so some may come twice; merging them by key does no harm.  The links that a poll
returns are kept in the folder ``links``, on storage that executors and driver share.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSourceStreamReader

from feedway.session import ensure_importable
from feedway.sources.http import PageSource, _Request, usable_records

CHANGES = "ENTITY_ID bigint, POLL bigint, START_URL string, RECORD map<string,string>"


class LinkFolder:
    """One small file per entity: the number of its last complete poll, the link it asked and the one to go on from."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)

    def save(self, entity: int, poll: int, asked: str, link: str) -> None:
        """Replaces the entity's file as a whole, so that a reader never sees half of one."""
        self.files.create_dir(self.path, recursive=True)
        part = f"{self.path}/.{entity}-{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as out:
            out.write(json.dumps({"poll": poll, "asked": asked, "link": link}).encode())
        self.files.move(part, f"{self.path}/{entity}.json")

    def last(self, entity: str) -> dict:
        path = f"{self.path}/{entity}.json"
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return {"poll": 0, "link": None}
        with self.files.open_input_stream(path) as file:
            return json.loads(file.read())


class _ChangeReader(DataSourceStreamReader):
    def __init__(self, options: dict, transport):
        self.options, self.transport = options, transport
        self.requests = {str(r["entity_id"]): r for r in json.loads(options["requests"])}

    def initialOffset(self) -> dict:
        return {"poll": 0, "links": {}}

    def latestOffset(self) -> dict:
        """The next poll and the links that it asks; it stays the same until that poll is complete."""
        folder = LinkFolder(self.options["links"])
        last = {entity: folder.last(entity) for entity in self.requests}
        poll = max((x["poll"] for x in last.values()), default=0)
        if all(x["poll"] == poll for x in last.values()):
            poll += 1
        next_link = lambda x: x["asked"] if x["poll"] == poll else x["link"]
        return {"poll": poll, "links": {entity: next_link(x) or self.requests[entity]["url"] for entity, x in last.items()}}

    def partitions(self, start: dict, end: dict) -> list[_Request]:
        return [_Request(self.requests[entity] | {"url": url, "audit_id": end["poll"], "strategy": "linked"})
                for entity, url in end["links"].items() if entity in self.requests]

    def read(self, partition: _Request) -> Iterator[tuple]:
        request = partition.request
        entity, poll, link = request["entity_id"], request["audit_id"], request["url"]
        for records, delta_link in usable_records(request, self.transport(self.options)):
            link = delta_link if (delta_link or "").strip() else link
            for record in records:
                yield entity, poll, request["url"], record
        LinkFolder(self.options["links"]).save(entity, poll, request["url"], link)


class ChangeSource(PageSource):
    """The ``feedway_changes`` streaming data source (see the module documentation)."""

    @classmethod
    def name(cls) -> str:
        return "feedway_changes"

    def schema(self) -> str:
        return CHANGES

    def streamReader(self, schema) -> _ChangeReader:
        return _ChangeReader(self.options, self.transport)


def service_changes(spark: SparkSession, requests: list[dict], links: str, source: type[ChangeSource] = ChangeSource, **options) -> DataFrame:
    """A stream of (ENTITY_ID, POLL, START_URL, RECORD), each trigger being one poll of all ``requests``.

    A request has entity_id, url (where the first poll begins) and format.  ``links`` belongs to
    one stream, like its checkpoint, and a stream keeps its entities.  A poll that returns no link is followed by one from the
    same URL.  Connection options are those of the page source.
    """
    ensure_importable(spark)
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).options(requests=json.dumps(requests), links=links, **{k: str(v) for k, v in options.items()}).load()

"""The fetching data source, answered from a few recorded responses (made up here)."""

import json

from feedway.sources import http


def source_of(answers):
    """A page source that knows these answers by URL; a local class, so that executors get it by value."""
    class Recorded(http.PageSource):
        @classmethod
        def name(cls):
            return "recorded_pages"

        @staticmethod
        def transport(options):
            class Transport:
                def get(self, url):
                    assert json.loads(options["headers"]) == {"X-Client": "test"}
                    return answers.get(url, (404, None))

            return Transport()

    return Recorded


def v2(n, nxt=None):
    rows = ",".join(f'{{"Id":"{i}"}}' for i in range(n))
    return f'{{"d":{{"results":[{rows}]' + (f',"__next":"{nxt}"' if nxt else "") + "}}"


def recorded():
    base = "https://example.test/s/E"
    bodies = {"": v2(2, base + "?p=2"), "?p=2": v2(1, base + "?p=3"), "?p=3": v2(0),
              "?$top=2&$skip=0": v2(2), "?$top=2&$skip=2": v2(1), "?$top=2&$skip=4": v2(0)}
    return base, {base + rest: (200, body) for rest, body in bodies.items()}


def test_strategies_fetch_the_expected_pages(spark):
    base, answers = recorded()
    reqs = [
        {"entity_id": 1, "audit_id": 1, "url": base, "strategy": "single", "format": "odata_v2_json"},
        {"entity_id": 1, "audit_id": 2, "url": base, "strategy": "linked", "format": "odata_v2_json"},
        {"entity_id": 1, "audit_id": 3, "url": base, "strategy": "offset", "format": "odata_v2_json", "top": 2},
    ]
    pages = http.fetch_pages(spark, reqs, source=source_of(answers), headers='{"X-Client": "test"}')
    got = sorted((r.AUDIT_ID, r.PAGE_NO, r.URL, r.HTTP_STATUS) for r in pages.collect())
    assert got == [
        (1, 1, base, 200),
        (2, 1, base, 200), (2, 2, base + "?p=2", 200), (2, 3, base + "?p=3", 200),
        (3, 1, base + "?$top=2&$skip=0", 200), (3, 2, base + "?$top=2&$skip=2", 200), (3, 3, base + "?$top=2&$skip=4", 200),
    ]

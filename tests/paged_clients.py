"""Store clients for testing the paged source: an in-memory store, with failures."""

from __future__ import annotations

import json
import os

import pyarrow as pa

SCHEMA = pa.schema([("pk", pa.int64()), ("save_time", pa.int64()), ("attributes", pa.map_(pa.string(), pa.string()))])


class MemoryStore:
    """Serves rows given as JSON in the options; can fail on a chosen page number.

    The rows and the failures are made up for the tests."""

    def __init__(self, options):
        self.rows = json.loads(options["rows"])
        self.fail_page = int(options.get("fail_page", -1))
        self.closed_marker = options.get("closed_dir")
        self.pages = 0
        self.asked_dir = options.get("asked_dir")
        self.sharded = options.get("sharded", "false") == "true"

    def splits(self):
        return ["even", "odd"] if self.sharded else [None]

    def search(self, ranges, columns, limit, token=None, split=None):
        if self.pages == self.fail_page:
            raise OSError("store unavailable")
        self.pages += 1
        if self.asked_dir:
            with open(os.path.join(self.asked_dir, f"{os.getpid()}-{id(self)}-{self.pages}"), "w") as f:
                json.dump(sorted(ranges, key=repr), f)
        keep = [
            r for r in self.rows
            if all(r.get(c) is not None and (lo is None or r[c] >= lo) and (hi is None or r[c] < hi) for c, lo, hi in ranges)
            and (split is None or (r["pk"] % 2 == 0) == (split == "even"))
        ]
        keep.sort(key=lambda r: r["pk"])
        start = int(token or 0)
        page = keep[start : start + limit]
        table = pa.Table.from_pylist([{"pk": r["pk"], "save_time": r["save_time"], "attributes": r.get("attributes")} for r in page], schema=SCHEMA)
        nxt = start + limit
        return table, (str(nxt) if nxt < len(keep) else None)

    def close(self):
        if self.closed_marker:
            os.makedirs(self.closed_marker, exist_ok=True)
            with open(os.path.join(self.closed_marker, f"{os.getpid()}-{id(self)}"), "w") as f:
                f.write("closed")


def open_memory_store(options):
    return MemoryStore(options)

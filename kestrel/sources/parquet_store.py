"""A paged store client over a Parquet table, for running the paged source offline.

It answers ``search`` like a remote store would: the ranges are evaluated while
reading (pushed into the Parquet scan as an Arrow filter, so row groups outside the
ranges are skipped), rows come back in pages in the order of the files, and the token is
the number of rows before the next page.  A client keeps the scan open between pages and
holds a few record batches, however large its slice is.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds

_BATCH_ROWS = 8192


def _arrow_uri(path: str) -> str:
    """Hadoop's ``s3a://`` / ``s3n://`` spellings of S3 as Arrow's ``s3://``."""
    for hadoop_scheme in ("s3a://", "s3n://"):
        if path.startswith(hadoop_scheme):
            return "s3://" + path[len(hadoop_scheme) :]
    return path


class ParquetStoreClient:
    def __init__(self, path: str):
        self.dataset = ds.dataset(_arrow_uri(path), format="parquet")
        self.close()

    def splits(self):
        return [f.path for f in self.dataset.get_fragments()]

    def _scan(self, ranges, columns, split):
        """Record batches of the matching rows, read as they are asked for."""
        cond = None
        for column, lo, hi in ranges:
            c = pc.field(column)
            part = c.is_valid()
            if lo is not None:
                part = part & (c >= lo)
            if hi is not None:
                part = part & (c < hi)
            cond = part if cond is None else cond & part
        source = self.dataset if split is None else ds.dataset(split, format="parquet", filesystem=self.dataset.filesystem)
        return source.to_batches(columns=list(columns), filter=cond, batch_size=_BATCH_ROWS, batch_readahead=1, fragment_readahead=1)

    def search(self, ranges, columns, limit, token=None, split=None):
        start = int(token or 0)
        asked = (tuple(map(tuple, ranges)), tuple(columns), split)
        skip = 0
        if (asked, start) != self._position:  # not the page after the last one: scan again
            self._batches, self._ready, skip = self._scan(ranges, columns, split), None, start
        # One row more than the page needs tells whether another page follows.
        while self._ready is None or self._ready.num_rows <= limit:
            batch = next(self._batches, None)
            if batch is None:
                break
            rows = pa.Table.from_batches([batch]).slice(min(skip, batch.num_rows))
            skip -= batch.num_rows - rows.num_rows
            if self._ready is None or not self._ready.num_rows:
                self._ready = rows
            elif rows.num_rows:
                self._ready = pa.concat_tables([self._ready, rows])
        if self._ready is None:
            return None, None
        page, self._ready = self._ready.slice(0, limit), self._ready.slice(limit)
        self._position = (asked, start + limit)
        return page, (str(start + limit) if self._ready.num_rows else None)

    def close(self):
        self._batches, self._ready, self._position = None, None, None


def open_client(options: dict) -> ParquetStoreClient:
    return ParquetStoreClient(options["path"])

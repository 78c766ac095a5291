"""Tables that streams append to in small batches and that still consist of few, well-sized files.

Every micro-batch is written to a folder of its own. After a fixed number of them they are merged with the last, still
small, merged part; a part that has reached a good size is closed and never rewritten. What counts is told by the name of an
empty file in ``_state``: the last whole batch, the last merged batch and the last batch in closed parts. It is made after
the data is there, so that readers see each batch whole and once, a failed write or merge counts for nothing, and a repeated
batch changes nothing.

With a key, the table holds one current row per key. Merging then drops replaced rows, and all parts are merged once the
changes reach a quarter of the table.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.tables import quote_name

MAX_FILE_BYTES = 128 << 20
BATCHES_PER_MERGE = 8
FILLED = 0.8  # part of the largest file size that files are planned to have
ROW_GROUP_BYTES = 32 << 20  # a large file is read by several tasks
PARTS = T.StructType().add("_kind", "string").add("_first", "long").add("_last", "long")


@dataclass(frozen=True, order=True)
class State:
    """The last batch that is whole, merged and closed, and the settings that the table was made with."""

    last: int = -1
    merged: int = -1
    closed: int = -1
    per_merge: int = BATCHES_PER_MERGE
    max_file_bytes: int = MAX_FILE_BYTES


def latest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key`` the whole row with the greatest ``order``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    return rows.groupBy(key).agg(F.max_by(whole, order).alias("_row")).select("_row.*")


class FoldedTable:
    """A table in the folder ``path``, filled by one stream with one checkpoint.

    ``key`` and ``order`` make it a table of current rows: of each key the one with the greatest order. The settings for
    merging are kept with the table; those given later don't count.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str | None = None, order: str | None = None,
                 per_merge: int = BATCHES_PER_MERGE, max_file_bytes: int = MAX_FILE_BYTES):
        self.spark, self.path, self.schema, self.key, self.order = spark, path, schema, key, order
        self._columns = [f"`{c}`" for c in schema.names]
        self._made: set[str] = set()
        self._replaced: list[str] = []  # folders of this run that only readers who started earlier still need
        self._files = self._hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not self._files.exists(self._hadoop_path(f"{path}/_state")):
            self._write(spark.createDataFrame([], schema), "closed", 0, -1, 1)
            self._note(State(per_merge=per_merge, max_file_bytes=max_file_bytes))

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def state(self) -> State:
        names = [f.getPath().getName() for f in self._files.listStatus(self._hadoop_path(f"{self.path}/_state"))]
        return max(State(*map(int, name.split("_"))) for name in names)

    def _note(self, state: State) -> None:
        self._files.create(self._hadoop_path(f"{self.path}/_state/" + "_".join(map(str, astuple(state))))).close()

    def _part(self, kind: str, first: int, last: int) -> str:
        return f"{self.path}/_kind={kind}/_first={first}/_last={last}"

    def _write(self, rows: DataFrame, kind: str, first: int, last: int, files: int | None = None) -> None:
        rows = rows.repartition(files) if files else rows.hint("rebalance")
        part = self._part(kind, first, last)
        rows.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(part)
        self._made.add(part)

    def _bytes(self, kind: str, first: int, last: int) -> int:
        part = self._hadoop_path(self._part(kind, first, last))
        return self._files.getContentSummary(part).getLength() if self._files.exists(part) else 0

    def _condition(self) -> str:
        """SQL that picks the parts which make up the table."""
        state = self.state()
        return (f"(_kind = 'closed' AND _last {'=' if self.key else '<='} {state.closed}) "
                f"OR (_kind = 'open' AND _first = {state.closed + 1} AND _last = {state.merged}) "
                f"OR (_kind = 'batch' AND _first > {state.merged} AND _last <= {state.last})")

    def _rows(self, condition: str) -> DataFrame:
        schema = T.StructType([*self.schema.fields, *PARTS.fields])
        return self.spark.read.schema(schema).parquet(self.path).where(condition)

    def _current(self, rows: DataFrame) -> DataFrame:
        return latest_rows(rows, self.key, self.order) if self.key else rows

    def read(self, with_files: bool = False) -> DataFrame:
        """The rows of all whole batches, with ``file_path`` and ``file_bytes`` of their files if wanted.

        The result keeps what it was made from. Files that a merge replaces go with the next merge, so a query that takes
        longer than that should be run again.
        """
        more = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_bytes")]
        return self._current(self._rows(self._condition()).select(*self._columns, *more * with_files))

    def publish(self, view: str) -> None:
        """Make the present rows readable as the catalog view ``view``; repeat this after each batch."""
        columns = ", ".join(self._columns)
        rows = f"SELECT {columns} FROM parquet.`{self.path}` WHERE {self._condition()}"
        if self.key:
            rows = f"SELECT latest.* FROM (SELECT max_by(struct({columns}), `{self.order}`) AS latest FROM ({rows}) GROUP BY `{self.key}`)"
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(view)} AS {rows}")

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a micro-batch, unless the table has them, and merge if enough batches wait."""
        state = self.state()
        if batch > state.last:
            self._write(self._current(rows.select(*self._columns)), "batch", batch, batch)
            state = replace(state, last=batch)
            self._note(state)
        while state.last - state.merged >= state.per_merge:
            state = self._merge(state)

    def settle(self) -> None:
        """Merge the batches that still wait if they have many files, as large batches do; for when the stream pauses."""
        state = self.state()
        waiting = (self._hadoop_path(self._part("batch", b, b)) for b in range(state.merged + 1, state.last + 1))
        files = sum(f.getPath().getName().endswith(".parquet") for part in waiting for f in self._files.listStatus(part))
        if files > state.per_merge:
            self._merge(state, state.last)

    def _merge(self, state: State, pause: int | None = None) -> State:
        # Always the same batches, so that a merge that failed is repeated in the same place. At a pause they may be
        # others the next time, so that part stays open: what is left of a failed merge is then never read.
        until = state.merged + state.per_merge if pause is None else pause
        first = state.closed + 1
        sources = [("batch", b, b) for b in range(state.merged + 1, until + 1)]
        if state.merged > state.closed:
            sources.append(("open", first, state.merged))
        size = sum(self._bytes(*s) for s in sources)
        closing = False
        if self.key and pause is None:
            base = ("closed", 0, state.closed)
            closing = 4 * size >= self._bytes(*base)
            if closing:
                sources.append(base)
                size, first = size + self._bytes(*base), 0
        files = max(1, -int(-size // (FILLED * state.max_file_bytes)))
        if not self.key and pause is None:
            closing = size >= 0.55 * state.max_file_bytes * files
        rows = self._rows(" OR ".join(f"(_kind = '{k}' AND _first = {a} AND _last = {b})" for k, a, b in sources))
        self._write(self._current(rows.select(*self._columns)), "closed" if closing else "open", first, until, files)
        state = replace(state, merged=until, closed=until if closing else state.closed)
        self._note(state)
        for part in self._replaced:
            self._files.delete(self._hadoop_path(part), True)
        self._replaced = [part for s in sources if (part := self._part(*s)) in self._made]
        return state

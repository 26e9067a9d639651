"""Remove lines shared by many documents, using LSM-style sorted runs of line hashes.

Everything here is DataFrame code; no Python runs on the executors.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.errors import JobError
from tillwright.operators.joins import lookup_join
from tillwright.sources.buckets import BucketedFolder
from tillwright.sources.scratch import discard, materialize, unique_name
from tillwright.sources.store import TableStore

LINES_PER_BUCKET = 250_000

_WHITE_SPACE = " \t\n\v\f\r"
# Each normalized line is identified by two 64-bit hashes.
_HASH_COLUMNS = ["hash_1", "hash_2"]
_RUN_SCHEMA = "hash_1 bigint, hash_2 bigint, n_docs bigint"


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, n_batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Remove from every document the lines that occur in at least ``min_docs`` documents.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII letters;
    blank lines are always kept. Returns every row with all its columns, the cleaned ``text``, ``n_lines``
    and ``n_dropped``; the last two overwrite columns of the same name. The documents are added to a new
    :class:`LineCountStore` in ``n_batches`` batches; the batch count does not affect the result.

    A null or empty text counts as one blank line and is returned empty. Texts are never truncated.
    Rows that share an id count as one document, as do rows with a null id that share a text, but each
    row is cleaned independently. Empty input gives an empty result.
    """
    lines = materialize(hash_lines(docs))
    n_buckets = min(
        math.ceil((lines.count() + 1) / LINES_PER_BUCKET),
        BucketedFolder.most_buckets(docs.sparkSession),
    )
    store = TableStore(docs.sparkSession)
    line_counts = LineCountStore(store, min_docs, n_buckets, fanout)
    for batch_id in range(n_batches):
        line_counts.add(
            str(batch_id),
            lines.filter(F.pmod(F.hash("doc_key"), F.lit(n_batches)) == batch_id),
        )
    cleaned_docs = line_counts.strip(docs, lines)
    discard(lines)
    store.root.remove()
    return cleaned_docs


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hashes, its line number and the keys of its source row."""
    lines = docs.select(
        *_row_keys(),
        F.posexplode(_split_lines(F.col("text"))).alias("line_number", "line"),
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.col("line") != ""
    )
    normalized = trimmed.withColumn(
        "key", F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hashes = (F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return normalized.select("doc_key", "text_key", "line_number", *hashes)


class LineCountStore:
    """The document frequency of each line, updated incrementally and stored as levels of sorted runs.

    A run is a folder of (hash, count), bucketed and sorted by hash. All runs have the same bucketing, so
    joining and merging them needs no shuffle. Each batch is sort-merge anti-joined against the lines that
    are already common in any run, and the remaining counts are written as a level-0 run. Whenever a level has
    ``fanout`` runs, they are compacted into one run on the next level, so a hash is rewritten once per level.

    Runs written by an earlier process stay on disk after compaction; the store's latest commit
    lists the active ones.
    """

    def __init__(
        self, store: TableStore, min_docs: int, n_buckets: int, fanout: int = 3
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1, and fanout at least 2")
        self._store = store
        self._min_docs = min_docs
        self._n_buckets = n_buckets
        self._fanout = fanout
        self._layout = {"min_docs": min_docs, "n_buckets": n_buckets}
        self._written: set[str] = set()
        if (stored := store.progress.get("layout", self._layout)) != self._layout:
            raise JobError(f"the runs in {store.root} were built with {stored}")

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs on each level, starting at level 0."""
        return self._store.progress.get("levels", [])

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Count the :func:`hash_lines` output of new documents in one commit. Already committed batches are skipped."""
        if batch_id in self._store.progress.get("batches", []):
            return
        counts = lines.groupBy(*_HASH_COLUMNS).agg(
            F.count_distinct("doc_key").alias("n_docs")
        )
        counts = counts.repartition(self._n_buckets, *_HASH_COLUMNS)
        for run in self._read_all():
            counts = counts.join(
                run.filter(F.col("n_docs") >= self._min_docs).hint("merge"),
                _HASH_COLUMNS,
                "left_anti",
            )
        with self._store.transaction() as tx:
            levels = self._with_run(self.levels, self._write(counts))
            tx.progress.update(
                layout=self._layout,
                levels=levels,
                batches=[*tx.progress.get("batches", []), batch_id],
            )
        for run_name in self._written.difference(*levels):
            (self._store.root / run_name).remove()
            self._written.remove(run_name)

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove the currently common lines from ``docs``, given their :func:`hash_lines` output as ``lines``.

        The result has the columns of :func:`drop_common_lines` and does not depend on later batches.
        """
        common_hashes = (
            self._merged(self._read_all())
            .filter(F.col("n_docs") >= self._min_docs)
            .select(*_HASH_COLUMNS)
        )
        lines_to_drop = (
            lookup_join(lines, common_hashes, _HASH_COLUMNS, "left_semi")
            .groupBy("doc_key", "text_key")
            .agg(F.collect_set("line_number").alias("numbers"))
        )
        keyed_docs = docs.select(*_row_keys(), F.struct("*").alias("row"))
        joined = lookup_join(
            keyed_docs, materialize(lines_to_drop), ["doc_key", "text_key"], "left"
        )
        drop_indices = F.coalesce("numbers", F.array().cast("array<int>"))

        def remove_lines(doc_lines: Column) -> Column:
            retained_lines = F.transform(
                F.array_except(
                    F.sequence(F.lit(0), F.size(doc_lines) - 1), drop_indices
                ),
                lambda i: doc_lines[i],
            )
            count_columns = F.size(doc_lines).cast("long").alias("n_lines"), F.size(
                drop_indices
            ).cast("long").alias("n_dropped")
            return F.struct(
                F.array_join(retained_lines, "\n").alias("text"), *count_columns
            )

        # Pass the lines as a lambda argument so the text is split once instead of once per retained line.
        cleaned = joined.select(
            "row",
            F.inline(
                F.transform(F.array(_split_lines(F.col("row.text"))), remove_lines)
            ),
        )
        updated_row = reduce(
            lambda acc, name: acc.withField(name, F.col(name)),
            cleaned.columns[1:],
            F.col("row"),
        )
        return cleaned.select(updated_row.alias("row")).select("row.*")

    def _with_run(self, levels: list[list[str]], run_name: str) -> list[list[str]]:
        lowest_level, *higher_levels = levels or [[]]
        if len(lowest_level) + 1 < self._fanout:
            return [[*lowest_level, run_name], *higher_levels]
        compacted = self._merged(
            [self._folder(run).read() for run in (*lowest_level, run_name)]
        )
        return [[], *self._with_run(higher_levels, self._write(compacted))]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        if not runs:
            raise JobError(f"no batch has been added to {self._store.root} yet")
        return (
            reduce(DataFrame.union, runs)
            .groupBy(*_HASH_COLUMNS)
            .agg(F.sum("n_docs").alias("n_docs"))
        )

    def _read_all(self) -> list[DataFrame]:
        return [
            self._folder(run_name).read() for level in self.levels for run_name in level
        ]

    def _write(self, counts: DataFrame) -> str:
        run_name = unique_name("run")
        self._folder(run_name).write(counts)
        self._written.add(run_name)
        return run_name

    def _folder(self, run_name: str) -> BucketedFolder:
        return BucketedFolder(
            self._store.root / run_name, _RUN_SCHEMA, _HASH_COLUMNS, self._n_buckets
        )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_keys() -> tuple[Column, Column]:
    """Return ``doc_key``, which identifies a document, and ``text_key``, which distinguishes its rows by text."""
    return F.coalesce("doc_id", F.xxhash64("text")).alias("doc_key"), F.xxhash64(
        "text"
    ).alias("text_key")

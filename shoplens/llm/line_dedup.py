"""Cross-document line deduplication, backed by an LSM-style index of sorted runs.

A line's key is the line with surrounding whitespace trimmed and A-Z lower-cased. A run is a table of key hashes and
their document counts, bucketed and sorted by hash so that runs can be merged and joined bucket by bucket.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import (
    ASCII_WHITESPACE,
    DOC_KEY,
    ascii_lower,
    join_on_doc_key,
    doc_key,
    let,
    unused_column_name,
    text_or_empty,
)
from shoplens.operators.skew import salted_lookup_join, get_shuffle_partitions
from shoplens.storage import (
    WorkDirManager,
    list_names,
    materialize,
    read_json,
    new_scratch_path,
    write_json_once,
)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line whose key has at least ``min_chars`` characters and occurs in at least ``min_docs`` documents.

    Returns every row of ``docs`` with its remaining lines as ``text``, plus ``n_lines`` (the original count) and
    ``n_dropped``. A null or empty text counts as one empty line. Rows with the same ``doc_id``, including null, count
    as one document. The corpus is indexed in ``batches`` batches, which does not affect the result.
    Each text is processed in full by a single task, regardless of length. Empty input returns no rows. Existing
    columns with the same names as the added columns are overwritten.
    """
    work_dirs = WorkDirManager(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "lines")
    )
    index = LineIndex(
        docs.sparkSession, index_path := work_dirs.fresh("index"), min_docs, min_chars
    )
    batched_lines = _hash_lines(docs, min_chars).withColumn(
        "batch", F.pmod(F.xxhash64(f"{DOC_KEY}.doc_id"), batches)
    )
    batched_lines.write.partitionBy("batch").parquet(
        lines_path := work_dirs.fresh("lines")
    )
    lines = docs.sparkSession.read.schema(batched_lines.schema).parquet(lines_path)
    for batch_id in range(batches):
        index.add(batch_id, lines.where(F.col("batch") == batch_id))
    cleaned_docs = index.clean(docs, lines.drop("batch"))
    work_dirs.discard(index_path, lines_path)
    return cleaned_docs


class LineIndex:
    """Incremental index of document counts per line, persisted in ``folder`` and resumed from there.

    Each batch adds a run to level 0. When a level reaches ``fan_in`` runs, they are compacted into one run on the next
    level. A batch is committed when its manifest is written, so failed or replayed batches are never counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 10,
        min_chars: int = 1,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        self._min_docs = min_docs
        self._min_chars = min_chars
        self._run_folders = WorkDirManager(spark, f"{folder}/runs")
        self._manifest = dict(
            rule=[min_docs, min_chars],
            buckets=get_shuffle_partitions(spark),
            batch=-1,
            levels=[],
        )
        if manifest_names := [
            name for name in list_names(spark, f"{folder}/manifests") if name.isdigit()
        ]:
            self._manifest = read_json(
                spark, f"{folder}/manifests/{manifest_names[-1]}"
            )
        self._batches = set(map(int, manifest_names))
        if self._manifest["rule"] != [min_docs, min_chars]:
            raise ValueError(
                f"{folder} was built with min_docs and min_chars {self._manifest['rule']}"
            )

    @property
    def levels(self) -> list[list[str]]:
        """Paths of the live runs, grouped by level."""
        return [list(level) for level in self._manifest["levels"]]

    def push(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Index a batch of new documents and return them without the lines that have reached ``min_docs`` so far."""
        lines = self.hashed_lines(docs)
        self.add(batch_id, lines)
        return self.clean(docs, lines)

    def hashed_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_key``, ``line_number`` and a 128-bit ``line_hash``, which is null if the key is too short."""
        return materialize(_hash_lines(docs, self._min_chars))

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Add counts for a batch of ``hashed_lines``, skipping lines that are already common in an existing run."""
        if batch_id in self._batches:
            return
        if batch_id <= self._manifest["batch"]:
            raise ValueError(
                f"batch numbers must rise, and {self._manifest['batch']} was the last"
            )
        line_doc_pairs = (
            lines.where(F.col("line_hash").isNotNull())
            .select("line_hash", f"{DOC_KEY}.doc_id")
            .distinct()
        )
        counts = line_doc_pairs.groupBy("line_hash").agg(F.count("*").alias("n_docs"))
        for run_path in self._live_runs():
            counts = counts.join(
                self._common(self._read(run_path)), "line_hash", "anti"
            )

        levels = [*self.levels, []]
        obsolete_runs = []
        run_path = self._write(counts)
        for level in levels:
            level.append(run_path)
            if len(level) < self._fan_in:
                break
            run_path = self._write(self._merged(level))
            obsolete_runs += level
            level.clear()

        manifest = self._manifest | dict(
            batch=batch_id, levels=levels if levels[-1] else levels[:-1]
        )
        write_json_once(
            self._spark, f"{self._folder}/manifests/{batch_id:012d}", manifest
        )
        self._manifest = manifest
        self._batches.add(batch_id)
        self._run_folders.discard(*obsolete_runs)

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove common lines from ``docs``, given their ``hashed_lines``. Hot join keys are salted.

        The result no longer depends on the run files, so later batches can safely compact them.
        """
        if run_paths := self._live_runs():
            lines = salted_lookup_join(
                lines, self._common(self._merged(run_paths)), ["line_hash"], "anti"
            )
        retained_col = unused_column_name(docs, "kept_lines")
        retained_lines = materialize(
            lines.groupBy(DOC_KEY).agg(
                F.sort_array(F.collect_set("line_number")).alias(retained_col)
            )
        )
        line_numbers = F.coalesce(retained_col, F.array().cast("array<int>"))
        n_lines = F.size(_split_lines()).cast("long")
        text = let(
            _split_lines(),
            lambda doc_lines: F.array_join(
                F.transform(line_numbers, lambda i: doc_lines[i]), "\n"
            ),
        )
        columns = {
            "n_lines": n_lines,
            "n_dropped": n_lines - F.size(line_numbers),
            "text": text,
        }
        return (
            join_on_doc_key(docs, retained_lines)
            .withColumns(columns)
            .drop(retained_col)
        )

    def _live_runs(self) -> list[str]:
        return [run_path for level in self.levels for run_path in level]

    def _common(self, counts: DataFrame) -> DataFrame:
        return (
            counts.where(F.col("n_docs") >= self._min_docs)
            .select("line_hash")
            .hint("merge")
        )

    def _merged(self, run_paths: list[str]) -> DataFrame:
        return (
            reduce(DataFrame.union, map(self._read, run_paths))
            .groupBy("line_hash")
            .agg(F.sum("n_docs").alias("n_docs"))
        )

    def _write(self, counts: DataFrame) -> str:
        run_path = self._run_folders.fresh("run")
        n_buckets = self._manifest["buckets"]
        with self._passing_table() as table_name:
            writer = (
                counts.repartition(n_buckets, "line_hash")
                .write.bucketBy(n_buckets, "line_hash")
                .sortBy("line_hash")
            )
            writer.saveAsTable(table_name, "parquet", path=run_path)
        return run_path

    def _read(self, run_path: str) -> DataFrame:
        location = run_path.replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} (line_hash binary, n_docs long) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._manifest['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in the catalog. The table is external, so dropping it leaves the files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    # Compute the document key before the explode. In the same projection, it would rehash the text for every line.
    lines = docs.select(doc_key(), "text").select(
        DOC_KEY, F.posexplode(_split_lines()).alias("line_number", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
    digest = F.substring(F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, 16)
    line_hash = F.when(F.length("line") >= min_chars, digest).alias("line_hash")
    return lines.select(DOC_KEY, "line_number", line_hash)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")

"""An archive by hour that short batches append to, with their many small files merged into large ones.

A merge copies all that an hour holds into new files and then, in one last step, notes which
batches these replace. Readers go by the notes. So an interrupted merge changes nothing, an
archive can be read while it is merged, and a batch that runs again adds nothing, before or after.
Replaced files are never read again; a storage rule can expire them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.blacklist import hour_parts
from botsieve.sources.tables import read_or_empty

HOUR = ["year", "month", "day", "hour"]
NOTES = "year int, month int, day int, hour int, merge long, batches array<long>"
#: Rows in a merged file, at most.
ROWS_PER_FILE = 5_000_000


class MergedArchive:
    """Archived rows under one folder. One process merges at a time; any number append and read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def append(self, rows: DataFrame, when: Column, batch_id: int) -> None:
        """Add the rows of a batch under the UTC hour of ``when``. A batch that runs again replaces itself."""
        (rows.select("*", *hour_parts(when)).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*HOUR, "batch_id").parquet(f"{self.root}/batches"))

    def _notes(self) -> dict[str, tuple[int, set[int]]]:
        """The last merge of each hour and the batches in it."""
        rows = read_or_empty(self.spark, f"{self.root}/merges", NOTES).select(*HOUR, "merge", "batches").collect()
        return {"/".join(f"{name}={r[name]}" for name in HOUR): (r["merge"], set(r["batches"])) for r in sorted(rows, key=lambda r: r["merge"])}

    def _batches(self) -> dict[str, set[int]]:
        """Batches that appended to each hour."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, "batches", *(f"{name}=*" for name in [*HOUR, "batch_id"])]))
        found: dict[str, set[int]] = {}
        for status in place.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(place) or []:
            *_, year, month, day, hour, batch = status.getPath().toString().split("/")
            found.setdefault("/".join([year, month, day, hour]), set()).add(int(batch.removeprefix("batch_id=")))
        return found

    def _current(self, hours: set[str] | None = None) -> list[tuple[str, list[str]]]:
        """Folders that hold the archive, or only some of its hours, as (base folder, folders in it)."""
        notes, appended = self._notes(), self._batches()
        wanted = set(notes) | set(appended) if hours is None else hours
        merged = [f"{self.root}/merged/merge={notes[h][0]}/{h}" for h in sorted(wanted & set(notes))]
        single = [f"{self.root}/batches/{h}/batch_id={b}" for h in sorted(wanted & set(appended))
                  for b in sorted(appended[h] - notes.get(h, (0, set()))[1])]
        return [(f"{self.root}/merged", merged), (f"{self.root}/batches", single)]

    def read(self, hours: set[str] | None = None) -> DataFrame:
        """All rows with year, month, day and hour. There must be some."""
        parts = [self.spark.read.option("basePath", base).parquet(*folders).drop("merge", "batch_id")
                 for base, folders in self._current(hours) if folders]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def merge(self) -> int:
        """Merge the files of every hour that more than one batch, or one since its last merge, appended to.

        Returns the number of hours merged.
        """
        notes = self._notes()
        due = {h: found for h, found in self._batches().items() if not found <= notes.get(h, (0, set()))[1] and (len(found) > 1 or h in notes)}
        if not due:
            return 0
        number = 1 + max((merge for merge, _ in notes.values()), default=0)
        (self.read(set(due)).repartition(*HOUR).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
         .partitionBy(*HOUR).parquet(f"{self.root}/merged/merge={number}"))
        done = [(*(int(part.split("=")[1]) for part in h.split("/")), number, sorted(found)) for h, found in due.items()]
        self.spark.createDataFrame(done, NOTES).coalesce(1).write.mode("append").parquet(f"{self.root}/merges")
        return len(due)

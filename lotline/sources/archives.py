"""Read and write ZIP archives of JSON Lines files, with the delivery date in the archive name.

:func:`read_archives` also serves as a reference for implementing a custom reader for a job input.
"""

import io
import zipfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import storage
from lotline.functions.columns import quoted

# Decompress members in chunks of about this size, so a task holds little more than one compressed archive in memory.
_CHUNK_BYTES = 8 * 2**20


def read_archives(
    spark: SparkSession,
    uri: str,
    member_suffix: str,
    ddl_schema: str,
    day_column: str = "export_date",
) -> DataFrame:
    """Read records from members ending in ``member_suffix``, adding the ``yyyy-MM-dd`` date from the archive name.

    Each archive is extracted by one task and is limited to 2 GB. A record that violates the schema fails the read.
    """

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for day, content in (
            archive for batch in batches for archive in zip(*batch.columns)
        ):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                for member in (
                    info
                    for info in archive.infolist()
                    if info.filename.endswith(member_suffix)
                ):
                    with io.TextIOWrapper(
                        archive.open(member), "utf-8-sig", newline="\n"
                    ) as reader:
                        while lines := reader.readlines(_CHUNK_BYTES):
                            yield pa.record_batch(
                                {"day": pa.repeat(day, len(lines)), "line": lines}
                            )

    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(uri)
    )
    day = F.regexp_extract("path", r"(\d{4}-\d\d-\d\d)[^/]*$", 1).try_cast("date")
    lines = archives.select(day, "content").mapInArrow(
        extract_lines, "day date, line string"
    )
    record = F.from_json("line", ddl_schema, {"mode": "FAILFAST"})
    return lines.filter(F.col("line").rlike(r"\S")).select(
        F.col("day").alias(day_column), F.inline(F.array(record))
    )


def write_archives(df: DataFrame, path: str, day_column: str = "export_date") -> int:
    """Write one or more ZIP archives per day to a new PyArrow-accessible directory and return the row count."""
    readme = f"One JSON object per line, with the fields {df.drop(day_column).schema.toDDL()}\n"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(path)
        fs.create_dir(root)
        for batch_index, batch in enumerate(batches):
            for day, records in groupby(
                batch.to_pylist(), key=lambda record: record["day"]
            ):
                buffer = io.BytesIO()
                with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                    archive.writestr("readme.txt", readme)
                    archive.writestr(
                        "records.jsonl",
                        "".join(record["line"] + "\n" for record in records),
                    )
                # File names are deterministic, so a retried task overwrites its output instead of duplicating it.
                with fs.open_output_stream(
                    f"{root}/{day}_{TaskContext.get().partitionId()}_{batch_index}.zip"
                ) as file:
                    file.write(buffer.getvalue())
            yield pa.record_batch({"rows": [batch.num_rows]})

    if storage.exists(df.sparkSession, path):
        raise FileExistsError(path)
    fields = F.struct(*map(quoted, df.drop(day_column).columns))
    lines = (
        df.select(day_column, F.to_json(fields))
        .toDF("day", "line")
        .sortWithinPartitions("day", "line")
    )
    row_count = (
        lines.mapInArrow(write_partition, "rows long")
        .agg(F.zeroifnull(F.sum("rows")))
        .first()[0]
    )
    storage.touch(df.sparkSession, f"{path}/_SUCCESS")
    return row_count

"""CSV export and re-import of per-ticker files.

Rows are hash-partitioned by ticker and written with ``partitionBy("ticker")``:
each ticker's rows sit in one task, so every ticker directory receives exactly
one part file, written in parallel. The part files are then renamed to the
per-ticker names (``data/{TICKER}_history.csv``, ``predictions_{TICKER}.csv``)
through the Hadoop file-system API, a metadata operation per file, several at a time.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_CSV_COLUMNS = (
    ("date", "Date"), ("open", "Open"), ("high", "High"), ("low", "Low"),
    ("close", "Close"), ("adj_close", "Adj Close"), ("volume", "Volume"),
)
FORECAST_CSV_COLUMNS = (("date", "Date"), ("predicted_close", "PredictedClose"))
POST_CSV_COLUMNS = (("date_text", "Date"), ("username", "username"), ("content", "content"), ("sentiment", "sentiment"))

#: A rename is one short call to the file system, most of it waiting.
RENAMES_AT_ONCE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def writers(spark: SparkSession) -> int:
    """Tasks that write files: a number of its own, as small rows would else end in one task that opens every file."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def write_per_key_csv(df: DataFrame, out_dir: str, name_pattern: str, columns, key: str = "ticker",
                      order: str = "date") -> list[str]:
    """Write one CSV file per ``key`` value named ``name_pattern.format(key value)``.

    ``columns`` maps DataFrame columns to header names. Files with the same names
    are replaced by an atomic rename. Returns the written paths.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    cols = [F.col(src).alias(dst) for src, dst in columns]
    (
        df.select(F.col(key), *cols, F.col(order).alias("_order"))
        .repartition(writers(spark), key)
        .sortWithinPartitions(key, "_order")
        .drop("_order")
        .write.mode("errorifexists")
        .partitionBy(key)
        .option("header", True)
        .option("maxRecordsPerFile", 0)  # one file per key, whatever the session says
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        # Tasks put their files in place themselves, not the driver one by one; nobody reads the staging folder before that.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .csv(staging)
    )
    fs, staging_path = _fs(spark, staging)
    jvm = spark._jvm
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staging_path.toUri(), spark._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/{key}=*/part-*"))
    parts = [status.getPath().toString() for status in found]
    targets = {}
    for part in parts:
        value = _unescape(part.rsplit("/", 2)[1].split("=", 1)[1])
        if value in targets:
            raise RuntimeError(f"{value!r} was written as several files; one was expected")
        targets[value] = f"{out_dir.rstrip('/')}/{name_pattern.format(value)}"
    for folder in {target.rsplit("/", 1)[0] for target in targets.values()}:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))

    def rename(part: str, target: str) -> str:
        source, path = jvm.org.apache.hadoop.fs.Path(part), jvm.org.apache.hadoop.fs.Path(target)
        # Only the overwriting rename replaces an earlier export atomically everywhere, but on local disks it starts processes.
        if fs.exists(path) or not fs.rename(source, path):
            fc.rename(source, path, overwrite)
        return path.toString()

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        written = list(pool.map(rename, parts, targets.values()))
    fs.delete(staging_path, True)  # the staging folder this call created
    return written


def _unescape(s: str) -> str:
    """Undo Hive-style escaping of a partition value (``%XX`` sequences)."""
    out, i = [], 0
    while i < len(s):
        if s[i] == "%" and i + 3 <= len(s):
            try:
                out.append(chr(int(s[i + 1:i + 3], 16)))
                i += 3
                continue
            except ValueError:
                pass
        out.append(s[i])
        i += 1
    return "".join(out)


def _read_csv_strings(spark: SparkSession, pattern: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(pattern)
        .withColumn("_file", F.col("_metadata.file_name"))
    )


def read_price_csvs(spark: SparkSession, pattern: str) -> DataFrame:
    """Read per-ticker history CSVs; the ticker comes from the file name."""
    raw = _read_csv_strings(spark, pattern)
    num = {dst: F.col(f"`{dst}`") for _, dst in PRICE_CSV_COLUMNS}
    return raw.select(
        F.regexp_extract("_file", r"^(.+)_history\.csv$", 1).alias("ticker"),
        F.to_date(num["Date"], "yyyy-MM-dd").alias("date"),
        *[num[dst].cast("double").alias(src) for src, dst in PRICE_CSV_COLUMNS[1:6]],
        num["Volume"].cast("long").alias("volume"),
    )


def read_forecast_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of saved forecast files: ``(file_name, written_at, date, predicted_close)``."""
    return _read_csv_strings(spark, pattern).select(
        F.col("_file").alias("file_name"), F.col("_metadata.file_modification_time").alias("written_at"),
        F.to_date("Date", "yyyy-MM-dd").alias("date"), F.col("PredictedClose").cast("double").alias("predicted_close"),
    )


def read_forecast_csvs(spark: SparkSession, pattern: str) -> DataFrame:
    """Read saved forecasts; ticker from ``predictions_{TICKER}.csv``, step renumbered by date."""
    from pyspark.sql import Window

    raw = _read_csv_strings(spark, pattern)
    rows = raw.select(
        F.regexp_extract("_file", r"^predictions_(.+)\.csv$", 1).alias("ticker"),
        F.to_date("Date", "yyyy-MM-dd").alias("date"),
        F.col("PredictedClose").cast("double").alias("predicted_close"),
    )
    w = Window.partitionBy("ticker").orderBy("date")
    return rows.select("ticker", F.row_number().over(w).cast("int").alias("step"), "date", "predicted_close")

"""Writers for finished results.

Each writes one named dataset inside an output folder and replaces an earlier dataset of that name.
Nothing else in the folder is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rezone.sources.folders import Folder

# RFC 4180 quoting, with text written exactly as it is.
DELIMITED_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _check_safe_to_overwrite(df: DataFrame, path: str) -> str:
    """``path``, after making sure that writing ``df`` there would destroy nothing but an earlier result."""
    if Folder(df.sparkSession, path).has_foreign_files():
        raise FileExistsError(
            f"{path} holds files that no job wrote. Move them, or choose another output folder."
        )
    return path


def sink_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    path = _check_safe_to_overwrite(df, f"{folder}/{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_by_period(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as Parquet with a folder per ``period``, in files of a sensible size."""
    writer = (
        df.hint("rebalance", "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.parquet(
        _check_safe_to_overwrite(df, f"{folder}/{name}"), partitionBy="period"
    )


def overwrite_period(df: DataFrame, folder: str, name: str, period: int) -> None:
    """Let the rows of ``df``, even if it has none, replace one period of what :func:`sink_by_period` wrote."""
    writer = df.where(df["period"] == period).drop("period").write.mode("overwrite")
    writer.parquet(_check_safe_to_overwrite(df, f"{folder}/{name}/period={period}"))


def sink_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write CSV with a header and ``NA`` for null. Read in name order, the files keep a sort order."""
    writer = df.write.mode("overwrite").options(**DELIMITED_OPTIONS)
    writer.csv(_check_safe_to_overwrite(df, f"{folder}/{name}"), nullValue="NA")


def sink_tsv(df: DataFrame, folder: str, name: str) -> None:
    """Write tab-separated UTF-8 with a header."""
    writer = df.write.mode("overwrite").options(**DELIMITED_OPTIONS, extension="tsv")
    writer.csv(_check_safe_to_overwrite(df, f"{folder}/{name}"), sep="\t")


def sink_json_lines(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> None:
    """Write one UTF-8 JSON object per line, with nulls spelt out."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", ignoreNullFields=False
    )
    writer.save(
        _check_safe_to_overwrite(df, f"{folder}/{name}"),
        format="json",
        partitionBy=partition_by,
    )

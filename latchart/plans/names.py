"""One name for each screen, however its name was spelt in the log."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.plans.tables import read_table
from latchart.schema import KEYS

#: The characters with the Unicode property White_Space.
WHITE_SPACE_CODES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = re.compile("[" + "".join(map(chr, WHITE_SPACE_CODES)) + "]+")


def standard_name(name: str) -> str:
    """`name` in Unicode form C, trimmed, with one space for each inner run of white space."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name)).strip(" ")


def unified_names(log: DataFrame) -> DataFrame:
    """Every screen of `log` as spelt there, with its standard name and how many spellings and rows share it.

    Rows with a NULL in one of the four keys are left out; other columns are
    not read.  Rows are counted per spelling first, so names are normalised
    once for each distinct screen and not for each access.
    """
    @F.pandas_udf("string")
    def standard(names: pd.Series) -> pd.Series:
        return names.map(standard_name)

    spelt = log.where(" and ".join(f"{key} is not null" for key in KEYS)).groupBy(*KEYS).agg(F.count("*").alias("rows"))
    same = Window.partitionBy("chain_id", "app_id", "page_type", "std_name")
    return spelt.withColumn("std_name", standard("page_name")).select(
        *KEYS, "std_name", "rows", F.count("*").over(same).alias("spellings"), F.sum("rows").over(same).alias("std_rows"))


def unify_screen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard name of every screen name in the log, so that a screen can be charted whole."""
    return unified_names(read_table(spark, data_dir, "page_loads"))

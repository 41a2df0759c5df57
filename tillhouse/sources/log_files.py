"""App log files written by collectors as UTF-8 text under ``<topic>/<yyyy-MM-dd>/``."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DayRange
from tillhouse.sources.folders import Folder

_DATE_FOLDER_PATTERN = r"(?:dt=)?([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Collectors use this suffix while writing a file, and rename the file once it is complete.
_IN_PROGRESS_SUFFIX = ".tmp"


class LogFiles:
    """A point-in-time listing of a topic's completed files for ``days``. Other days are not listed.

    ``dt`` is parsed from the date directory's name, which may also be ``dt=<yyyy-MM-dd>``.
    """

    def __init__(self, inbox: Folder, topic: str, days: DayRange) -> None:
        start_date = days.first.isoformat()
        end_date = days.last.isoformat()
        matches = (
            re.fullmatch(_DATE_FOLDER_PATTERN, name) for name in (inbox / topic).names()
        )
        date_dirs = (
            match[0]
            for match in matches
            if match and start_date <= match[1] <= end_date
        )
        reader = inbox.spark.read.schema("value string").option(
            "recursiveFileLookup", True
        )
        self._text = reader.text([(inbox / topic / name).path for name in date_dirs])
        self._topic = topic

    def names(self) -> DataFrame:
        """Return the ``file`` path and ``dt`` of each completed file."""
        paths = [
            (path,)
            for path in self._text.inputFiles()
            if not path.endswith(_IN_PROGRESS_SUFFIX)
        ]
        paths_df = self._text.sparkSession.createDataFrame(paths, "path string")
        return paths_df.select(*self._file_and_day("path"))

    def lines(self, files: list[str]) -> DataFrame:
        """Read ``line`` and ``dt`` from the given files. Other files are not opened."""
        file, day = self._file_and_day("_metadata.file_path")
        return self._text.filter(file.isin(files)).select(
            F.col("value").alias("line"), day
        )

    def _file_and_day(self, path: str) -> tuple[Column, Column]:
        # Normalize the URI, since Spark may put either one or three slashes after the scheme.
        file = F.regexp_replace(path, ":/+", ":/")
        day = F.regexp_extract(
            path, f".*/{self._topic}/{_DATE_FOLDER_PATTERN}/", 1
        ).cast("date")
        return file.alias("file"), day.alias("dt")

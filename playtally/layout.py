"""Directory layout of the data root and the output root."""

from dataclasses import dataclass

# Paths for one delivery, relative to its data root.
SOURCES = (1, 2, 3)
RAW_FOLDER = "raw_data/"
INTAKE_FOLDER = "intake/"
ARCHIVE_FOLDER = "archived_data/"
EXPORTS_FOLDER = "reference_data/"
USERS_FILE = "reference_data/users/users.csv"
SONGS_FILE = "reference_data/songs/songs.csv"


def get_play_file_path(source_no: int) -> str:
    return f"{RAW_FOLDER}streams{source_no}/streams{source_no}.csv"


@dataclass(frozen=True)
class OutputTables:
    """Paths of the tables that the KPI jobs write under one output root."""

    root: str

    @property
    def processed(self) -> str:
        return f"{self.root}/processed_data"

    @property
    def clean_plays(self) -> str:
        return f"{self.root}/clean_plays"

    def reference(self, name: str) -> str:
        """Return the path of the users or songs export that the processed table was joined to."""
        return f"{self.root}/joined_exports/{name}"

    def kpi(self, name: str) -> str:
        return f"{self.root}/kpi_data/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/keyed_exports/{name}"

    def store(self, name: str) -> str:
        return f"{self.root}/store/{name}"

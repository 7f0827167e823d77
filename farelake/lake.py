"""Storage paths for each layer of a data lake, and catalog names for its tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """A lake's root path on storage shared by all executors, and its catalog database."""

    root: str
    database: str = "farelake"

    @property
    def bronze(self) -> str:
        """Path to the raw feeds as delivered, and the zone lookup file."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the cleaned trips and their load log."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the data marts."""
        return f"{self.root}/gold"

    @property
    def rejected(self) -> str:
        """Quarantine path for raw rows that violate a cleaning rule."""
        return f"{self.root}/quarantine/rejected"

    @property
    def resent(self) -> str:
        """Quarantine path for raw rows that are probable duplicates of existing silver rows."""
        return f"{self.root}/quarantine/resent"

    @property
    def removed(self) -> str:
        """Quarantine path for silver rows removed by a repair."""
        return f"{self.root}/quarantine/removed"

    @property
    def results(self) -> str:
        """Path to report exports, test results, validations and run outcomes."""
        return f"{self.root}/results"

    def table(self, name: str) -> str:
        """Return the qualified catalog name of one of the lake's tables or views."""
        return f"{self.database}.{name}"

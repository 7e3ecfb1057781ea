"""Exceptions raised when input or a would-be load breaks a rule."""


class WarehouseError(Exception):
    """Base class for every rejection raised by the library."""


class MissingInputError(WarehouseError):
    """One or more input tables or files do not exist."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("missing inputs: " + ", ".join(self.missing))


class HeaderError(WarehouseError):
    """The wide file lacks an identifier, has no year column or a bad year name."""


class UnknownPeriodError(WarehouseError):
    """A period name is outside the vocabulary."""


class IntegrityError(WarehouseError):
    """A would-be load breaks at least one integrity rule."""

    def __init__(self, violations):
        self.violations = violations
        text = "; ".join(f"{t}.{r}={n}" for t, r, n in violations)
        super().__init__("load rejected: " + text)


class HierarchyError(WarehouseError):
    """The area hierarchy is ambiguous (two world rows, two matching continents)."""


class ConflictError(WarehouseError):
    """A natural key maps to two different descriptions."""


class LoadStopped(WarehouseError):
    """A load was stopped on purpose after one of its writes."""


class CatalogConflictError(WarehouseError):
    """A catalog table that another owner has registered is in the way."""


class SharedFolderError(WarehouseError):
    """No folder is known that the driver and all executors share."""

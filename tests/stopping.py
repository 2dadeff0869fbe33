"""Fault injection that fails a job after it writes a table's files but before it commits them."""


class Stopped(Exception):
    """A simulated mid-job failure."""


class WriteFailureInjector:
    """Raises `Stopped` once, on a chosen write to a table identified by name or path."""

    def __init__(self) -> None:
        self._allowed: dict[str, int] = {}

    def at(self, table: str, writes_allowed: int = 0) -> None:
        self._allowed[table] = writes_allowed

    def before_write(self, path: str) -> None:
        table = path if path in self._allowed else path.rpartition("/")[2]
        if table in self._allowed:
            self._allowed[table] -= 1
            if self._allowed[table] == -1:
                raise Stopped

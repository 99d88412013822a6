"""Column roles that define a model's target and features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

LABEL = "label"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class ColumnRoles:
    """The target and feature columns of a table.

    A row is labelled 0 if its `target` equals `negative` exactly, and 1 otherwise. `renamed`
    and `dropped` apply to the raw table; features are listed by their names after renaming.
    """

    categorical: tuple[str, ...] = ()
    continuous: tuple[str, ...] = ()
    target: str = LABEL
    negative: str = "0"
    renamed: Mapping[str, str] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names in order: categorical first, then continuous."""
        return (*self.categorical, *self.continuous)

    def new_name(self, raw_name: str) -> str:
        """Return the name of a raw column after renaming."""
        return self.renamed.get(raw_name, raw_name)

    def check_against(self, raw_names: Sequence[str]) -> None:
        """Raise `ValueError` if the target or a feature is missing after renaming and dropping the raw columns."""
        available_cols = [
            name for name in map(self.new_name, raw_names) if name not in self.dropped
        ]
        if missing_cols := [
            name for name in (*self.features, self.target) if name not in available_cols
        ]:
            raise ValueError(
                f"The table lacks {missing_cols}; its columns are {available_cols}."
            )

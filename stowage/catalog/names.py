"""Parse table names and distinguish them from SQL queries."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote

from stowage.errors import InvalidOption

_DATASET_PATTERN = r"\w+"
_TABLE_NAME_PATTERN = re.compile(
    rf"(?:(?:(?P<project>\w[^\s`]*)[.:])?(?P<dataset>{_DATASET_PATTERN})\.)?(?P<table>[^.:`]+)"
)
_SQL_KEYWORD_PATTERN = re.compile(
    r"\b(select|with|from|where|join|union)\b", re.IGNORECASE
)


@dataclass(frozen=True, order=True)
class TableName:
    """A fully qualified table name. Projects contain datasets, which are namespaces of tables."""

    project: str
    dataset: str
    table: str

    @classmethod
    def parse(cls, text: str, project: str, dataset: str | None = None) -> TableName:
        """Parse ``project.dataset.table``, ``project:dataset.table``, ``dataset.table`` or
        ``table``, with or without enclosing backticks. Missing parts default to the arguments.
        """
        name = text.strip()
        parts = _TABLE_NAME_PATTERN.fullmatch(name[1:-1] if _is_quoted(name) else name)
        if parts is None:
            raise InvalidOption(
                f"{text!r} is not a name of the form [[project.]dataset.]table"
            )
        dataset = parts["dataset"] or dataset
        if dataset is None:
            raise InvalidOption(
                f"{text!r} names no dataset, and no default dataset is set"
            )
        return cls(parts["project"] or project, dataset, parts["table"])

    @property
    def is_wildcard(self) -> bool:
        """Whether the name ends in ``*``, matching all tables with the preceding prefix."""
        return self.table.endswith("*")

    @property
    def folder(self) -> str:
        """The table's path, relative to the warehouse root."""
        return (
            f"{dataset_folder(self.project, self.dataset)}/{quote(self.table, safe='')}"
        )

    def __str__(self) -> str:
        return f"{self.project}.{self.dataset}.{self.table}"


def project_folder(project: str) -> str:
    if not project[:1].isalnum():
        raise InvalidOption(
            f"{project!r} is not a project name: start with a letter or digit"
        )
    return quote(project, safe="")


def dataset_folder(project: str, dataset: str) -> str:
    if not is_dataset_name(dataset):
        raise InvalidOption(
            f"{dataset!r} is not a dataset name: use letters, digits and _"
        )
    return f"{project_folder(project)}/{quote(dataset)}"


def is_dataset_name(text: str) -> bool:
    return re.fullmatch(_DATASET_PATTERN, text) is not None


def is_query(text: str) -> bool:
    """Return whether ``text`` is SQL. Table names with spaces and a SQL keyword need backticks."""
    text = text.strip()
    return (
        len(text.split()) > 1
        and not _is_quoted(text)
        and bool(_SQL_KEYWORD_PATTERN.search(text))
    )


def _is_quoted(text: str) -> bool:
    return len(text) > 1 and text[0] == text[-1] == "`"

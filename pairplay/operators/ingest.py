"""Validation and parsing rules for the four raw line formats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pairplay.errors import MalformedLineError
from pairplay.functions import fields
from pairplay.functions.expressions import named_columns

SCORE_COUNT = 9
HEADER_MARKER = "id_1"

_HEADER = "header"


@dataclass(frozen=True, eq=False)
class LineFormat:
    """Spark SQL rules for validating and parsing a ``line`` column.

    ``faults`` maps each rejection reason to its condition, and the first match is reported. ``everyday``
    is a fast-path regex that matches only valid lines and lets nearly all of them skip the per-field
    checks. Reasons listed in ``tolerated`` never fail a job in strict mode.
    """

    table: str
    everyday: str
    faults: Mapping[str, str]
    columns: Mapping[str, str]
    tolerated: Sequence[str] = ()

    @property
    def fault(self) -> str:
        """SQL expression for a line's rejection reason, which is null for valid lines."""
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in self.faults.items()
        )
        return f"CASE WHEN line RLIKE r'{self.everyday}' THEN NULL {when_clauses} END"

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse each valid line into typed columns, preceded by the ``keep`` columns."""
        column_exprs = (f"{expr} AS {name}" for name, expr in self.columns.items())
        return lines.filter(f"{self.fault} IS NULL").selectExpr(*keep, *column_exprs)

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return rejected lines, excluding headers, in the quarantine schema."""
        classified = lines.selectExpr(
            f"'{self.table}' AS source_table",
            "pos",
            "file_name",
            "line_no",
            "line",
            f"{self.fault} AS reason",
        )
        return classified.filter(f"reason != '{_HEADER}'")

    def require_well_formed(self, lines: DataFrame) -> None:
        """Raise ``MalformedLineError`` if any line is rejected for a reason not in ``tolerated``."""
        malformed = (
            self.rejects(lines).filter(~col("reason").isin(*self.tolerated)).first()
        )
        if malformed:
            location = (
                f"{malformed.file_name}, line {malformed.line_no}"
                if malformed.line_no
                else f"pos {malformed.pos}"
            )
            raise MalformedLineError(
                f"{malformed.reason} in {self.table} at {location}: {malformed.line!r}"
            )

    def tally(self, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count total, header, valid and rejected lines, optionally grouped by the ``by`` columns."""
        classified = lines.selectExpr(*by, f"{self.fault} AS fault")
        return classified.groupBy(*by).agg(
            *named_columns(
                n_lines="count(*)",
                n_headers=f"count_if(fault = '{_HEADER}')",
                n_rows="count_if(fault IS NULL)",
                n_rejects=f"count_if(fault != '{_HEADER}')",
            )
        )


_FLAG_INDEX = 2 + SCORE_COUNT
_PAIR_FIELDS = f"split(line, ',', {_FLAG_INDEX + 2})"
_PAIR_IDS = [fields.field_at("line", ",", i) for i in range(2)]
_SCORES = [fields.to_score(f"get({_PAIR_FIELDS}, {2 + i})") for i in range(SCORE_COUNT)]

# Comma-delimited: two record ids, nine scores and the match flag. Extra fields are ignored.
PAIR_FORMAT = LineFormat(
    table="pair_lines",
    everyday=r"\A\d{1,9}+,\d{1,9}+,"
    + r"(?:[0-9?],|\d\.\d++,)" * SCORE_COUNT
    + r"(?i:false|true)\z",
    faults={
        _HEADER: f"contains(line, '{HEADER_MARKER}')",
        "field_count": f"size({_PAIR_FIELDS}) <= {_FLAG_INDEX}",
        "bad_integer": f"NOT forall(slice({_PAIR_FIELDS}, 1, 2), x -> {fields.is_integer('x')})",
        "bad_score": f"NOT forall(slice({_PAIR_FIELDS}, 3, {SCORE_COUNT}), x -> {fields.is_score('x')})",
        "bad_flag": f"NOT {fields.is_boolean(f'get({_PAIR_FIELDS}, {_FLAG_INDEX})')}",
    },
    columns={
        "id1": fields.to_integer(_PAIR_IDS[0]),
        "id2": fields.to_integer(_PAIR_IDS[1]),
        "scores": f"array({', '.join(_SCORES)})",
        "matched": fields.to_boolean(f"get({_PAIR_FIELDS}, {_FLAG_INDEX})"),
    },
)

_PLAY_FIELDS = {
    name: fields.field_at("line", " ", i)
    for i, name in enumerate(["user_id", "artist_id", "plays"])
}

# User id, artist id and play count, delimited by single spaces. Trailing spaces are ignored.
PLAY_FORMAT = LineFormat(
    table="play_lines",
    everyday=r"\A\d{1,9}+ \d{1,9}+ \d{1,9}+\z",
    faults={
        "field_count": f"size(split(rtrim(line), ' ')) != {len(_PLAY_FIELDS)}",
        "bad_integer": " OR ".join(
            f"NOT {fields.is_integer(field)}" for field in _PLAY_FIELDS.values()
        ),
    },
    columns={name: fields.to_integer(field) for name, field in _PLAY_FIELDS.items()},
)

_NO_TAB = r"NOT contains(line, '\t')"
_FIRST_FIELD, _SECOND_FIELD = (fields.field_at("line", r"\t", i) for i in range(2))

# Tab-delimited: id and name, which may contain tabs. Malformed lines only lose a display name, so they are tolerated.
ARTIST_FORMAT = LineFormat(
    table="artist_lines",
    everyday=r"\A\d{1,9}+\t",
    faults={
        "field_count": _NO_TAB,
        "bad_integer": f"NOT {fields.is_integer(_FIRST_FIELD)}",
    },
    columns={
        "artist_id": fields.to_integer(_FIRST_FIELD),
        "name": fields.trimmed(r"substr(line, instr(line, '\t') + 1)"),
    },
    tolerated=("field_count", "bad_integer"),
)

# Tab-delimited: alias id and canonical id. Lines with an empty alias id are skipped; extra fields are ignored.
ALIAS_FORMAT = LineFormat(
    table="alias_lines",
    everyday=r"\A\d{1,9}+\t\d{1,9}+\z",
    faults={
        "empty_alias": f"{_FIRST_FIELD} = ''",
        "field_count": _NO_TAB,
        "bad_integer": f"NOT ({fields.is_integer(_FIRST_FIELD)} AND {fields.is_integer(_SECOND_FIELD)})",
    },
    columns={
        "alias_id": fields.to_integer(_FIRST_FIELD),
        "canonical_id": fields.to_integer(_SECOND_FIELD),
    },
    tolerated=("empty_alias",),
)

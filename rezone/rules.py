"""Default election rules: ballots, state coverage and file layouts.

Operators take these values as parameters. A data folder can override those that change between elections;
see ``rezone.settings``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

FIRST_BALLOT = "erststimmen"
SECOND_BALLOT = "zweitstimmen"
BALLOTS = (FIRST_BALLOT, SECOND_BALLOT)

# Zone-level totals, as opposed to per-party counts.
TOTALS = ("eligible", "voters", "valid", "invalid")

# Default parties for charts, wide tables and models.
MAIN_PARTIES = ("anker", "brise", "eiche", "funke", "kompass", "lerche")

# The current boundary vintage, and the election that has official results on those boundaries.
TARGET_VINTAGE = 2025
OFFICIAL_PERIOD = 2021


@dataclass(frozen=True)
class Coverage:
    """Participation of the current states in each election.

    ``states_in`` overrides the list of states for individual periods, such as a by-election.
    """

    founding_states: tuple[str, ...]
    joined_in: Mapping[str, int]
    everyone_from: int
    states_in: Mapping[int, tuple[str, ...]] = field(default_factory=dict)

    @property
    def western_states(self) -> tuple[str, ...]:
        """The states that participated in any election before ``everyone_from``."""
        return (*self.founding_states, *self.joined_in)


COVERAGE = Coverage(
    founding_states=("01", "02", "03", "04", "05", "06", "07", "08", "09"),
    joined_in={"10": 1957},
    everyone_from=1990,
)


@dataclass(frozen=True)
class SheetLayout:
    """Encoding and header position of a result sheet."""

    encoding: str
    preamble_lines: int
    header_rows: int


# Each layout is effective from its year until the next entry.
YEARLY_LAYOUTS = {
    0: SheetLayout("windows-1252", preamble_lines=5, header_rows=2),
    1991: SheetLayout("iso-8859-1", preamble_lines=5, header_rows=2),
    2005: SheetLayout("iso-8859-1", preamble_lines=5, header_rows=3),
    2017: SheetLayout("utf-8", preamble_lines=5, header_rows=3),
    2021: SheetLayout("utf-8", preamble_lines=2, header_rows=3),
    2022: SheetLayout("utf-8", preamble_lines=5, header_rows=3),
}
OFFICIAL_LAYOUT = SheetLayout("utf-8", preamble_lines=4, header_rows=2)


@dataclass(frozen=True)
class ElectionRules:
    """Election rules that can be overridden per data folder."""

    main_parties: tuple[str, ...] = MAIN_PARTIES
    target_vintage: int = TARGET_VINTAGE
    official_period: int = OFFICIAL_PERIOD
    official_layout: SheetLayout = OFFICIAL_LAYOUT
    yearly_layouts: Mapping[int, SheetLayout] = field(
        default_factory=YEARLY_LAYOUTS.copy
    )
    coverage: Coverage = COVERAGE


# File name pattern for yearly sheets; the capture group is the period.
YEARLY_SHEET_PATTERN = r"\Abtw([0-9]{4})_kerg\.csv\z"

# In both yearly and official sheets, three descriptive columns precede the counts.
FIRST_COUNT_COLUMN = 4


@dataclass(frozen=True)
class Numbering:
    """Numbering scheme for the subtotal rows of a sheet.

    From ``restarted_in`` onward, states are numbered from 1, like zones. State rows are then
    identified by their parent unit, and the grand total by its name.
    """

    first_subtotal: int
    overall_total: int
    restarted_in: int
    parent_of_states: str
    overall_name: str


NUMBERING = Numbering(
    first_subtotal=900,
    overall_total=999,
    restarted_in=2017,
    parent_of_states="99",
    overall_name="Bundesgebiet",
)


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping of a sheet's canonical column names to totals and party votes.

    Count columns are named ``<label><separator><ballot>``. ``totals`` lists the candidate columns
    for each total in priority order, with ``{ballot}`` as a placeholder for the ballot.
    Labels that match ``not_a_party`` are excluded from party votes.
    """

    separator: str
    totals: Mapping[str, tuple[str, ...]]
    not_a_party: str

    def columns_for(self, total: str, ballot: str) -> list[str]:
        """Return the candidate columns for a total and ballot, in priority order."""
        return [template.format(ballot=ballot) for template in self.totals[total]]


YEARLY_ROLES = ColumnRoles(
    separator="|",
    totals={
        "eligible": (
            "wahlberechtigte|{ballot}",
            "wahlberechtigte_name",
            "wahlberechtigte|erststimmen",
            "wahlberechtigte|zweitstimmen",
        ),
        "voters": (
            "waehlende|{ballot}",
            "waehlende_name",
            "waehlende|erststimmen",
            "waehlende|zweitstimmen",
        ),
        "valid": ("gueltige|{ballot}",),
        "invalid": ("ungueltige|{ballot}",),
    },
    not_a_party="^(wahlberechtigte|waehlende|gueltige|ungueltige)$",
)

OFFICIAL_ROLES = ColumnRoles(
    separator="_",
    totals={
        "eligible": ("wahlberechtigte",),
        "voters": ("waehlende",),
        "valid": ("gueltig_{ballot}",),
        "invalid": ("ungueltig_{ballot}",),
    },
    not_a_party="^(wahlberechtigte|waehlende|gueltig$|ungueltig$)",
)

# Regex rules that normalize yearly sheet headers. They are applied in order, and each replaces
# only its first match.
YEARLY_NAME_RULES = (
    (r"\A(?:wahlkreis|nr)\z", "wahlkreis_nr"),
    (r"\Agebiet\z", "wahlkreis_name"),
    (r"\Awaehler", "waehlende"),
    (r"gehoertzu", "gehoert_zu"),
    (r"gueltige_?stimmen", "gueltige"),
    (r".(?=erststimmen|zweitstimmen)", "|"),
)

# The single-ballot election. Its sheets have no ballot label, and its votes are treated as second ballots.
SINGLE_BALLOT_PERIOD = 1949

# Column name substrings that identify final results, previous-period results, and the unused
# trailing "other parties" column.
FINAL_MARKER = "_endgueltig"
PREVIOUS_PERIOD_MARKER = "vorperiode"
LAST_COLUMN_MARKER = "uebrige|zweit"

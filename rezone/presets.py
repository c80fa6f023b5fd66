"""Calendar, party aliases and column names of the German federal elections."""

# Maps each constituency boundary vintage to the elections that used it.
FEDERAL_ELECTIONS = {
    1949: (1949, 1953, 1957, 1961),
    1965: (1965, 1969, 1972),
    1976: (1976,),
    1980: (1980, 1983, 1987),
    1990: (1990,),
    1994: (1994,),
    1998: (1998,),
    2002: (2002,),
    2005: (2005,),
    2009: (2009,),
    2013: (2013,),
    2017: (2017,),
    2021: (2021,),
}

FEDERAL_MAIN_PARTIES = ("afd", "fdp", "gruene", "linke", "spd", "union")

# Spelling variants and predecessors of the six main parties. Replacements are applied in order.
FEDERAL_ALIASES = (
    ("alternative_fuer_deutschland", "afd"),
    ("b90gr", "gruene"),
    ("buendnis90diegruenen", "gruene"),
    ("buendnis_90die_gruenen", "gruene"),
    ("bündnis 90/die grünen", "gruene"),
    ("die grünen/bündnis 90", "gruene"),
    ("grüne", "gruene"),
    ("cdu", "union"),
    ("christlich_demokratische_union_deutschlands", "union"),
    ("christlichsoziale_union_in_bayern_ev", "union"),
    ("csu", "union"),
    ("csus", "union"),
    ("die linke.", "linke"),
    ("die_linke", "linke"),
    ("dielinke", "linke"),
    ("pds", "linke"),
    ("pds/ll", "linke"),
    ("freie_demokratische_partei", "fdp"),
    ("sozialdemokratische_partei_deutschlands", "spd"),
)

# The German names of the published columns.
GERMAN_COLUMNS = {
    "period": "jahr",
    "target_id": "wahlkreis_nr",
    "zone_name": "wahlkreis_name",
    "party": "partei",
    "votes": "stimmen",
    "share": "anteil",
    "eligible": "wahlberechtigte",
    "voters": "waehlende",
    "valid": "gueltige",
    "invalid": "ungueltige",
    "source_ids": "keys_hist",
    "weights": "fractions",
}

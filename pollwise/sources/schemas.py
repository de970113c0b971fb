"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a changed
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("pollster", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("election_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("dem_pct", T.DoubleType()),
    T.StructField("rep_pct", T.DoubleType()),
    T.StructField("respondents", T.LongType()),
    T.StructField("final_dem_pct", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

POLL_COLUMNS = [f.name for f in POLLS.fields]

# Columns a poll row cannot do without; a file missing one is rejected.
POLLS_REQUIRED = ["poll_id", "pollster", "state", "year", "election_date",
                  "end_date", "dem_pct", "rep_pct", "respondents",
                  "final_dem_pct", "loaded_at"]

# Header names used by raw poll files, mapped to ours.
POLL_HEADER_ALIASES = {
    "pollName": "pollster",
    "democratic": "dem_pct",
    "republican": "rep_pct",
    "numberOfRespondents": "respondents",
    "finalTwoPartyVSDemocratic": "final_dem_pct",
    "electionDate": "election_date",
}

STATE_MAP = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("division", T.StringType()),
])

STATE_MAP_COLUMNS = [f.name for f in STATE_MAP.fields]

# Header names of the census region file, mapped to ours.
STATE_MAP_HEADER_ALIASES = {
    "State Code": "state",
    "State": "state_name",
    "Region": "region",
    "Division": "division",
}

VOTE_RETURNS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("dem_votes", T.LongType()),
    T.StructField("rep_votes", T.LongType()),
    T.StructField("total_votes", T.LongType()),
])

VOTE_RETURNS_COLUMNS = [f.name for f in VOTE_RETURNS.fields]

# Header names of the results file, mapped to ours.
VOTE_RETURNS_HEADER_ALIASES = {
    "state_po": "state",
    "dem": "dem_votes",
    "rep": "rep_votes",
    "totalvotes": "total_votes",
}

# Identifier columns of the two sampled-draw tables; every other column
# holds one parameter.
STATE_FIT_ID_COLUMNS = ["chain", "iteration", "draw"]
FORECAST_ID_COLUMNS = ["cutoff", "chain", "iteration", "draw"]

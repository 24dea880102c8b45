"""The patent search-result configuration: envelope schema and table specs.

Every document leaf is a string, exactly as the search service sends it. Child field
names carry their entity prefix (``assignee_id``), which the dimension tables remove.
"""

from __future__ import annotations

from pyspark.sql import types as T

from nestnorm.spec import ChildSpec, DocumentSpec

# Document scalar fields, in the order the search request lists them.
PATENT_FIELDS = [
    "patent_abstract", "patent_average_processing_time", "patent_date", "patent_kind",
    "patent_num_cited_by_us_patents", "patent_num_claims", "patent_num_combined_citations",
    "patent_num_foreign_citations", "patent_num_us_application_citations",
    "patent_num_us_patent_citations", "patent_number", "patent_processing_time",
    "patent_title", "patent_type", "patent_year",
]

# Child record fields without their prefix, per child array.
ASSIGNEE_FIELDS = [
    "city", "country", "county", "first_name", "id", "last_name", "latitude", "location_id",
    "longitude", "organization", "sequence", "state", "state_fips", "total_num_inventors",
    "total_num_patents", "type",
]
INVENTOR_FIELDS = [
    "city", "country", "county", "county_fips", "first_name", "id", "last_name", "latitude",
    "location_id", "longitude", "sequence", "state", "state_fips", "total_num_patents",
]
CPC_FIELDS = ["category", "group_id", "section_id"]
IPC_FIELDS = ["class", "section"]
USPC_FIELDS = ["mainclass_id", "mainclass_title"]

# Number fields that arrive as strings.
NUMERIC_FIELDS = [
    "patent_num_cited_by_us_patents", "patent_num_claims", "patent_num_combined_citations",
    "patent_num_foreign_citations", "patent_num_us_application_citations",
    "patent_num_us_patent_citations", "patent_processing_time", "patent_year",
]

ARRAY_FIELDS = ["assignees", "inventors", "cpcs", "ipcs", "uspcs"]

# Run bookkeeping carried by every received document row.
RUN_COLUMNS = ["request_id", "run_date", "window_end", "page", "position"]


def _record(prefix: str, fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(prefix + f, T.StringType()) for f in fields])


ASSIGNEE_RECORD = _record("assignee_", ASSIGNEE_FIELDS)
INVENTOR_RECORD = _record("inventor_", INVENTOR_FIELDS)
CPC_RECORD = _record("cpc_", CPC_FIELDS)
IPC_RECORD = T.StructType([T.StructField("ipc_class", T.StringType()), T.StructField("ipc_section", T.StringType())])
USPC_RECORD = _record("uspc_", USPC_FIELDS)

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in PATENT_FIELDS]
    + [
        T.StructField("assignees", T.ArrayType(ASSIGNEE_RECORD)),
        T.StructField("inventors", T.ArrayType(INVENTOR_RECORD)),
        T.StructField("cpcs", T.ArrayType(CPC_RECORD)),
        T.StructField("ipcs", T.ArrayType(IPC_RECORD)),
        T.StructField("uspcs", T.ArrayType(USPC_RECORD)),
    ]
)

# One page of search results. Counts are read as text so that a count sent as a quoted
# number still parses; ``whole_number`` turns them into integers.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("patents", T.ArrayType(DOCUMENT_SCHEMA)),
        T.StructField("count", T.StringType()),
        T.StructField("total_patent_count", T.StringType()),
    ]
)

ASSIGNEE = ChildSpec("assignee", "assignees", "assignee_", ("id",), "id", "id")
INVENTOR = ChildSpec("inventor", "inventors", "inventor_", ("id",), "id", "id")
CPC = ChildSpec("cpc", "cpcs", "cpc_", ("group_id", "section_id"), "group_id", "group_id")

PATENT = DocumentSpec("patent", "patents", "patent_number", (ASSIGNEE, INVENTOR, CPC))

FACT_COLUMNS = PATENT_FIELDS + [c.link_column for c in PATENT.children]

# Stored table names in load order, with their key columns.
TABLE_KEYS = {"patent": "patent_number", "assignee": "id", "inventor": "id", "cpc": "group_id"}

"""Hand-written batches with known results, and edge inputs of the operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from nestnorm.operators.normalize import drop_array_columns, strip_prefix
from nestnorm.operators.selection import child_contains

# Two invented batches of search results (made up for the test).
BATCH_1 = (
    '{"count": 3, "total_patent_count": 3, "patents": ['
    '{"patent_number": "1001", "patent_date": "2021-01-01", "patent_title": "Gear",'
    ' "assignees": [{"assignee_id": "a1", "assignee_organization": "Acme Robotics", "assignee_city": "Austin"},'
    ' {"assignee_id": "a2", "assignee_organization": "Borealis Labs", "assignee_city": "Oslo"}],'
    ' "inventors": [{"inventor_id": "i1", "inventor_city": "Lyon"}, {"inventor_id": "i2", "inventor_city": "Kyoto"}],'
    ' "cpcs": [{"cpc_group_id": "G06F", "cpc_section_id": "G", "cpc_category": "inventional"},'
    ' {"cpc_group_id": "G06F", "cpc_section_id": "G", "cpc_category": "additional"},'
    ' {"cpc_group_id": "H04L", "cpc_section_id": "H", "cpc_category": "inventional"}]},'
    '{"patent_number": "1002", "patent_date": "2021-03-31", "patent_title": "Valve",'
    ' "assignees": [{"assignee_id": "a1", "assignee_organization": "Acme Robotics", "assignee_city": "Dallas"}],'
    ' "inventors": [{"inventor_id": "i2", "inventor_city": "Osaka"}],'
    ' "cpcs": [{"cpc_group_id": null, "cpc_section_id": null, "cpc_category": null}]},'
    '{"patent_number": "1003", "patent_date": "2021-02-15", "patent_title": "Lens", "assignees": [],'
    ' "inventors": [{"inventor_id": null, "inventor_city": "Lima"}, {"inventor_id": null, "inventor_city": "Quito"}],'
    ' "cpcs": null}]}'
)
BATCH_2 = (
    '{"count": 2, "total_patent_count": 2, "patents": ['
    '{"patent_number": "1002", "patent_date": "2021-03-31", "patent_title": "Valve, corrected",'
    ' "assignees": [{"assignee_id": "a1", "assignee_organization": "Acme Robotics", "assignee_city": "Denver"}],'
    ' "inventors": [{"inventor_id": "i2", "inventor_city": "Osaka"}],'
    ' "cpcs": [{"cpc_group_id": "H04L", "cpc_section_id": "H", "cpc_category": "additional"}]},'
    '{"patent_number": "1004", "patent_date": "2021-04-01", "patent_title": "Pump",'
    ' "assignees": [{"assignee_id": "a3", "assignee_organization": "Macmeans Ltd", "assignee_city": "Leeds"}],'
    ' "inventors": [{"inventor_id": null, "inventor_city": "Accra"}],'
    ' "cpcs": [{"cpc_group_id": "G06F", "cpc_section_id": "Y", "cpc_category": "inventional"},'
    ' {"cpc_group_id": "G06F", "cpc_section_id": "G", "cpc_category": "additional"}]}]}'
)


def _table(loader, name, cols):
    return sorted((tuple(r) for r in loader.current(name).select(*cols).collect()), key=repr)


def test_strip_prefix_refuses_collisions(spark):
    df = spark.createDataFrame([("x", "y")], "cpc_id string, id string")
    with pytest.raises(ValueError):
        strip_prefix(df, "cpc_")


def test_drop_array_columns_tests_the_type(spark):
    schema = T.StructType(
        [
            T.StructField("s", T.StructType([T.StructField("array_x", T.StringType())])),
            T.StructField("a", T.ArrayType(T.StringType())),
        ]
    )
    df = spark.createDataFrame([(("v",), ["w"])], schema)
    assert drop_array_columns(df).columns == ["s"]


def test_terms_with_wildcard_characters_match_literally(spark):
    schema = "assignees array<struct<assignee_organization:string>>"
    df = spark.createDataFrame([([("100% Lanve",)],), ([("1000 Lanve",)],), ([("Tri_Veka",)],), ([("TriXVeka",)],)], schema)
    assert df.where(child_contains("assignees", "assignee_organization", "100%")).count() == 1
    assert df.where(child_contains("assignees", "assignee_organization", "tri_")).count() == 1

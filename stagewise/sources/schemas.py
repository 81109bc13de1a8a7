"""Declared schemas of the raw tables.

Timestamps are zone-less UTC instants (``timestamp_ntz``); ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from ``name type, ...`` using the types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[type_name], True))
    return T.StructType(fields)


RAW_DDL = {
    "job_changes_history": (
        "time_changed timestamp_ntz, table_id bigint, `table` string, `column` string, "
        "old_value string, new_value string, job_id bigint"
    ),
    "job_match": (
        "id bigint, job_id bigint, developer_id bigint, created_ts timestamp_ntz, "
        "source string, confidence double, is_deleted bigint"
    ),
    "interactive_packet": "id bigint, job_id bigint, created_date timestamp_ntz, status_id bigint",
    "interactive_packet_developers": (
        "interactive_packet_id bigint, developer_id bigint, customer_feedback bigint, "
        "customer_feedback_last_updated timestamp_ntz"
    ),
    "self_serve_interview_requests": (
        "id bigint, job_id bigint, developer_id bigint, created_date timestamp_ntz, is_deleted bigint"
    ),
    "jobs": (
        "id bigint, company string, is_deleted bigint, created_date timestamp_ntz, job_value double, "
        "customer_category string, max_acceptable_rate double, vertical_eng_leader_id bigint, "
        "opportunity_owner_id bigint, talent_ops_id bigint"
    ),
    "staff_user": "id bigint, full_name string",
    "account": "id string, name string, Customer_Category__c string, region__c string",
    "opportunity": (
        "id string, accountid string, name string, name__c string, leadsource string, stagename string, "
        "createddate timestamp_ntz, closedate timestamp_ntz, project_start_date__c timestamp_ntz, "
        "date_lost__c timestamp_ntz, lost_stage__c string, customer_bill_rate__c double, "
        "cost_per_hour__c double, matching_system_developer_link__c string, "
        "matching_system_job_link__c string, workspace_match_id__c string, workspace_user_id__c string, "
        "opp_lost_reason__c string, opp_lost_reason_elaboration__c string, aborted_reason__c string, "
        "aborted_reason_elaboration__c string, isdeleted boolean, vertical_eng_leader__c string"
    ),
    "opportunity_history": "opportunityid string, createddate timestamp_ntz, stagename string",
    "opportunity_geo": "opportunityid string, location string, location_ori string",
    "job_packet": "id bigint, is_deleted bigint",
    "job_packet_developers": "packet_id bigint, developer_id bigint",
}

RAW_SCHEMAS: dict[str, T.StructType] = {name: _schema(ddl) for name, ddl in RAW_DDL.items()}

RAW_TABLE_NAMES = tuple(RAW_DDL)

# Shortlists of the kind that is no longer sent.
LEGACY_TABLE_NAMES = ("job_packet", "job_packet_developers")

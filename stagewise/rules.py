"""Business rules shared by the models: status codes, stage names, label maps,
thresholds, the rate card and exclusion patterns.

These values define the meaning of the fact tables; they are kept here, as
plain data, so that a correction is a one-line change and every operator that
uses a rule reads the same value.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Audit log (job_changes_history)
# ---------------------------------------------------------------------------

MATCH_TABLE = "ms2_job_match"
INTERACTIVE_PACKET_TABLE = "ms2_interactive_packet"

# Tables, fields and new values kept when extracting tracked status changes.
TRACKED_TABLES = ("ms2_interactive_packet", "ms2_job_match")
TRACKED_COLUMNS = ("packetStatusName", "statusId", "jobMatchStatusId")
TRACKED_NEW_VALUES = (
    "62", "64", "65", "66", "61", "67", "68", "71",
    "Sent", "Accepted By Client",
    "2", "3", "4", "5",
    "Hard Interview Rejection", "Soft Interview Rejection", "Trial Failed",
)
# A change counts only when it leaves one of these initial values (or NULL).
INITIAL_OLD_VALUES = ("Draft", "1")

# Match status field and the codes that mean the interview stage was reached.
MATCH_STATUS_COLUMN = "jobMatchStatusId"
INTERVIEW_STATUS_CODES = ("61", "62", "64", "65", "66", "67", "68", "71")
# Rejection codes: 64 is a soft interview rejection, 65 a hard one.
SOFT_REJECTION_CODE = "64"
HARD_REJECTION_CODE = "65"

# Interactive shortlist ("packet") statuses that mean it was sent to the client,
# the status field in the log, and the initial status a send leaves.
PACKET_STATUS_COLUMN = "statusId"
SENT_PACKET_STATUSES = (2, 3, 4, 5)
SENT_PACKET_STATUS_TEXT = ("2", "3", "4", "5")
PACKET_INITIAL_STATUS = "1"
NEW_PACKET_TYPE = "2.new_packet"

# Legacy shortlists: their table and status field in the log, and the texts that mean sent.
LEGACY_PACKET_TABLE = "ms2_job_packet"
LEGACY_PACKET_STATUS_COLUMN = "packetStatusName"
LEGACY_SENT_STATUSES = ("Sent", "Accepted By Client")
LEGACY_INITIAL_STATUS = "Draft"
OLD_PACKET_TYPE = "3.old_packet"
SELF_SERVE_TYPE = "1.self-serve"

# Match source that marks a client-initiated (self-serve) match; exact text.
SELF_SERVE_SOURCE = "self-serve"

# ---------------------------------------------------------------------------
# Company and account exclusions
# ---------------------------------------------------------------------------

# The in-house company. Requests on its jobs are not client demand, and its
# accounts and opportunities are dropped from the sales report.
INHOUSE_COMPANY = "Quillmark"
# Job companies excluded from self-serve requests (case-sensitive LIKE patterns).
EXCLUDED_REQUEST_COMPANY_PATTERNS = ("Quillmark", "%Quillmark Generic%")
# Lower-cased substrings that drop an opportunity from the sales report.
EXCLUDED_ACCOUNT_SUBSTRINGS = ("quillmark", "test")
EXCLUDED_OPPORTUNITY_NAME_SUBSTRINGS = ("quillmark",)

# ---------------------------------------------------------------------------
# Sales stages (OpportunityHistory.stagename)
# ---------------------------------------------------------------------------

STAGE_LOST = "Lost"
STAGE_ABORTED = "Project Aborted"
STAGE_COMPLETED = "Project Successfully Completed"
STAGE_PAYING = "Paying Customer"
STAGE_TRIAL = "2 Week Trial Start"
STAGE_SIGNED = "Engagement Agreement Signed"
STAGE_CHOSEN = "Resource Chosen"
STAGE_CHOSEN_MISSPELT = "Resource Choosen"

LOST_STAGES = (STAGE_LOST, STAGE_ABORTED)
TRIAL_STAGES = (STAGE_TRIAL, STAGE_PAYING)
SIGNED_STAGES = TRIAL_STAGES + (STAGE_SIGNED,)
CHOSEN_STAGES = SIGNED_STAGES + (STAGE_CHOSEN, STAGE_CHOSEN_MISSPELT)

# ---------------------------------------------------------------------------
# Labels
# ---------------------------------------------------------------------------

# Account / job tier -> sortable label.
TIER_LABELS = {
    "Platinum": "1.Platinum",
    "Gold": "2.Gold",
    "Silver": "3.Silver",
    "Bronze": "4.Bronze",
}
UNKNOWN_TIER_LABEL = "5.Unknown"
PLATINUM_TIER = "Platinum"

# Account region -> sortable label; unlisted text becomes an error label.
REGION_LABELS = {
    "Bay Area": "1.Bay Area",
    "Rest of US": "2.Rest of US",
    "Other top 30 per capita GDP Country. (Western Europe, Singapore, Australia, NZ, Japan, Canada etc.)": "3.Top 30 GDP",
    "Other country with lower per capita GDP": "4.Others",
}
REGION_ERROR_LABEL = "5.Error"

# Lead source: only this value marks an existing customer.
EXISTING_LEAD_SOURCE = "Existing Customer"

# ---------------------------------------------------------------------------
# Establishment thresholds and the rate card
# ---------------------------------------------------------------------------

# (locations, tiers, minimum active engagements), first match wins.
ESTABLISHMENT_RULES = (
    (("1.Bay Area", "2.Rest of US"), ("1.Platinum",), 3),
    (("1.Bay Area",), ("2.Gold", "3.Silver"), 2),
)
UNLABELED_LOCATION = "5.unlabeled"
DEFAULT_ESTABLISHED_MIN = 1

# Hourly value by (filled region, account tier): (established, not established).
RATE_CARD = (
    ("1.Bay Area", "1.Platinum", 11.7, 56.6),
    ("2.Rest of US", "1.Platinum", 11.7, 29.2),
    ("1.Bay Area", "2.Gold", 11.7, 22.2),
    ("2.Rest of US", "2.Gold", 11.7, 23.4),
    ("1.Bay Area", "3.Silver", 9.1, 14.7),
    ("2.Rest of US", "3.Silver", 6.5, 13.0),
    ("1.Bay Area", "4.Bronze", 5.85, 11.5),
    ("2.Rest of US", "4.Bronze", 3.9, 7.4),
    ("3.Top 30 GDP", "1.Platinum", 5.9, 5.8),
    ("4.Others", "1.Platinum", 2.0, 1.9),
    ("3.Top 30 GDP", "2.Gold", 5.9, 4.7),
    ("4.Others", "2.Gold", 2.0, 1.6),
    ("3.Top 30 GDP", "3.Silver", 3.3, 2.6),
    ("4.Others", "3.Silver", 1.1, 0.9),
    ("3.Top 30 GDP", "4.Bronze", 2.0, 1.5),
    ("4.Others", "4.Bronze", 0.7, 0.5),
)

# ---------------------------------------------------------------------------
# Day limits
# ---------------------------------------------------------------------------

CHOSEN_WITHIN_DAYS = 14
INTERVIEW_WITHIN_DAYS = 7
ATTRIBUTION_LOOKBACK_DAYS = 180

# Audit author written on the curated tables.
ETL_ACTOR = "etl"

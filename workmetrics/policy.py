"""Business constants of the scoring pipeline.

Every value here is a default: the operators take them as parameters, so a
team can change a threshold or a cutover date without touching code.
"""

from __future__ import annotations

import datetime as _dt

# The day the current scoring policy took effect; many rules are dated by it.
CUTOVER = _dt.date(2026, 7, 1)

# Local wall-clock time is a fixed UTC-6; slots and jobs are stored as local.
LOCAL_UTC_OFFSET_SECONDS = 6 * 3600

# A schedule slot lasts 30 minutes.
SLOT_SECONDS = 1800

# Night-shift activity is dated by (local time - 12 hours).
NIGHT_SHIFT_BOUNDARY_HOURS = 12

# Operational squads that never count towards agent metrics.
OPERATIONAL_SQUADS = ("wfm-ops", "training-pool", "floor-support")

# Squads left out of shrinkage (the operational ones plus three more).
SHRINKAGE_EXCLUDED_SQUADS = (
    "wfm-ops",
    "training-pool",
    "floor-support",
    "backoffice-docs",
    "email-escalations",
    "social-public",
)

# Meeting and leave labels dropped from adherence and occupancy slots.
MEETING_AND_LEAVE_LABELS = ("MEETING", "TRAINING", "COACHING", "SICK LEAVE")

# Labels that are not productive time.
NON_PRODUCTIVE_LABELS = ("LUNCH", "TIME OFF", "SICK LEAVE", "BREAK")

# Labels that are shrinkage; INVALID NOTATION joins them from SHRINKAGE_INVALID_FROM.
SHRINKAGE_LABELS = ("MEETING", "TRAINING", "COACHING", "SICK LEAVE", "TIME OFF", "BREAK")
SHRINKAGE_INVALID_FROM = _dt.date(2026, 3, 1)

# Shrinkage labels outside the agent's control.
UNCONTROLLABLE_LABELS = ("SICK LEAVE", "TIME OFF")

# Slot labels that count as off-queue work for occupancy.
OFFQUEUE_SLOT_LABELS = ("OFFQUEUE", "INVALID NOTATION")

# Activity statuses that count as connected, and the date from which a NULL status does too.
CONNECTED_STATUSES = ("available", "offqueue", "training")
NULL_STATUS_CONNECTED_FROM = _dt.date(2026, 1, 22)

# Status history further back than this before the period end is ignored.
STATUS_HISTORY_DAYS = 180

# Queue-job statuses that count as occupied time.
OCCUPYING_JOB_STATUSES = ("finished", "transferred", "skipped")

# Job dates before this month are attributed to this month's roster.
JOB_ROSTER_PIN_MONTH = _dt.date(2025, 12, 1)

# Queue job types whose benchmark key also carries the queue.
QUEUE_KEYED_JOB_TYPES = ("email", "back_office")

# Content classifications carry this tag.
CONTENT_TAG = "[CONTENT] "

# Off-queue job types counted per row for SLA; others are summed per ticket.
PER_ROW_SLA_TYPES = ("Catalog Review", "Price Update", "Banner Approval")

# Handle-time benchmark: pooled mean over months M-4..M before this date, month M alone after.
TRAILING_BENCHMARK_UNTIL = _dt.date(2026, 4, 1)
TRAILING_BENCHMARK_MONTHS = 5

# Occupancy is scored from this date.
OCCUPANCY_FROM = _dt.date(2026, 3, 1)

# Quality: case evaluations count from this date; blocklists apply before the cutover.
CASE_EVALUATION_FLOOR = _dt.date(2026, 5, 1)
BLOCKED_EMAIL_TAG = "+test"
TEST_AUDITOR_EMAIL = "qa.tester@qa.example"

# NPS: promoter and detractor score bounds, and the largest response lag in days.
NPS_PROMOTER_MIN = 9
NPS_DETRACTOR_MAX = 6
NPS_MAX_LAG_DAYS = 1

# Commendations: monthly target count.
COMMENDATION_TARGET = 5

# CSAT: scored questions and the lowest favourable answer.
CSAT_SCORED_QUESTIONS = ("q2", "q3", "q4", "q5", "q7")
CSAT_FAVOURABLE_MIN = 4

# CSAT month labels are Spanish month names, January to December.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# CSAT target-squad aliases (lower-cased alias -> squad).
CSAT_SQUAD_ALIASES = {"catalog": "content-catalog", "content moderation": "content-moderation"}

# Teams known to the rule validator.
KNOWN_TEAMS = ("core", "fraud", "social", "content")

# Scorecard display teams: support squads with a fixed team.
SQUAD_DISPLAY_TEAMS = {"quality": "Quality", "enablement": "Content"}

# Rule dates: this date means open-ended; 23:59 as an end time means end of day.
OPEN_END_DATE = _dt.date(9000, 1, 1)
END_OF_DAY_TEXT = "23:59"

# Validity ranges end on this date when no later range exists.
VALIDITY_SENTINEL = _dt.date(9999, 12, 31)
VALIDITY_HORIZON = _dt.date(2026, 7, 31)

# Component targets (metric, comparison, threshold) used by shares and counts of targets met.
TARGETS = (
    ("adherence", ">=", 95.0),
    ("handle_time", "<=", 100.0),
    ("sla_compliance", ">=", 95.0),
    ("normalized_occupancy", ">=", 100.0),
    ("quality", ">=", 95.0),
    ("csat", ">=", 95.0),
    ("nps", ">=", 88.0),
    ("commendations", ">=", 5.0),
)

# Manager-index targets.
SHRINKAGE_TARGET = 20.0
SHRINKAGE_RELAXED_TARGET = 23.0
SHRINKAGE_RELAXED_MONTHS = (_dt.date(2026, 5, 1), _dt.date(2026, 6, 1))
TARGETS_MET_TARGET = 70.0
IMPROVED_BENCHMARKS_TARGET = 60.0
IMPROVED_BENCHMARKS_UNTIL = _dt.date(2026, 5, 1)

# Weighted content manager index: months with a fixed project score.
PROJECT_SCORE = 100.0
PROJECT_WEIGHT = 0.10
PROJECT_MONTHS = (_dt.date(2026, 5, 1), _dt.date(2026, 6, 1))

# Newcomer window: the change month and the next two.
NEWCOMER_MONTHS = 3

# Calendar grains of every metric table.
GRAINS = ("day", "week", "month", "quarter", "semester", "year")

# Decimal places a metric value is rounded to before it is compared with a discrete target.
TARGET_DECIMALS = 9

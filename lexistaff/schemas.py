"""Declared schemas of the agency tables.

Reading with a declared schema keeps types stable whatever the files say and
lets the Parquet reader prune columns before anything is decoded.
"""

TASK_LOG = (
    "`index` BIGINT, PROJECT_ID STRING, PM STRING, TASK_ID BIGINT, "
    "`START` TIMESTAMP_NTZ, `END` TIMESTAMP_NTZ, TASK_TYPE STRING, "
    "SOURCE_LANG STRING, TARGET_LANG STRING, TRANSLATOR STRING, "
    "ASSIGNED TIMESTAMP_NTZ, READY TIMESTAMP_NTZ, WORKING TIMESTAMP_NTZ, "
    "DELIVERED TIMESTAMP_NTZ, RECEIVED TIMESTAMP_NTZ, `CLOSE` TIMESTAMP_NTZ, "
    "HOURS DOUBLE, HOURLY_RATE DOUBLE, COST DOUBLE, QUALITY_EVALUATION DOUBLE, "
    "MANUFACTURER STRING, MANUFACTURER_SECTOR STRING, MANUFACTURER_INDUSTRY_GROUP STRING, "
    "MANUFACTURER_INDUSTRY STRING, MANUFACTURER_SUBINDUSTRY STRING"
)

TRANSLATOR_SCHEDULES = (
    "`index` BIGINT, NAME STRING, `START` STRING, `END` STRING, "
    "MON INT, TUES INT, WED INT, THURS INT, FRI INT, SAT INT, SUN INT"
)

TRANSLATOR_RATES = (
    "`index` BIGINT, TRANSLATOR STRING, SOURCE_LANG STRING, TARGET_LANG STRING, HOURLY_RATE DOUBLE"
)

CLIENT_TERMS = (
    "`index` BIGINT, CLIENT_NAME STRING, SELLING_HOURLY_PRICE DOUBLE, MIN_QUALITY DOUBLE, WILDCARD STRING"
)

STATUS_EVENTS = (
    "EVENT_ID BIGINT, TASK_ID BIGINT, STATUS STRING, EVENT_TIME TIMESTAMP_NTZ, "
    "INGESTED_AT TIMESTAMP_NTZ, ACTOR STRING"
)

TASK_REQUESTS = "REQUEST_ID BIGINT, RECEIVED_AT TIMESTAMP_NTZ, CHANNEL STRING, BODY STRING"

ISSUE_REPORTS = "REPORT_ID BIGINT, SUBMITTED_AT TIMESTAMP_NTZ, TITLE STRING, DESCRIPTION STRING"

TRAFFIC_DAILY = "`date` DATE, desktop BIGINT, mobile BIGINT"

OFFICE_WORKBOOKS = "WORKBOOK_ID BIGINT, FILE_NAME STRING, RECEIVED_AT TIMESTAMP_NTZ, CONTENT BINARY"

TABLES = {
    "task_log": TASK_LOG,
    "translator_schedules": TRANSLATOR_SCHEDULES,
    "translator_rates": TRANSLATOR_RATES,
    "client_terms": CLIENT_TERMS,
    "status_events": STATUS_EVENTS,
    "task_requests": TASK_REQUESTS,
    "issue_reports": ISSUE_REPORTS,
    "traffic_daily": TRAFFIC_DAILY,
    "office_workbooks": OFFICE_WORKBOOKS,
}

# The four sheets of the agency workbook, in workbook order.
AGENCY_SHEETS = ("task_log", "translator_schedules", "client_terms", "translator_rates")

# Workflow stages of a task, in the order a task moves through them.
STAGES = ("ASSIGNED", "READY", "WORKING", "DELIVERED", "RECEIVED", "CLOSE")

# Weekday flag columns of a schedule, Monday first.
WEEKDAY_FLAGS = ("MON", "TUES", "WED", "THURS", "FRI", "SAT", "SUN")

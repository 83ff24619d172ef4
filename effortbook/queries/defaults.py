"""Default parameter values for the catalogue queries."""

import re
from datetime import date, datetime

from effortbook.functions.commands import Command

TRACKER = "central-desk"
REPORT_YEAR = 2023
CLOSING_YEAR = 2024
AS_OF = date(2025, 1, 1)
HISTORY_END = datetime(2025, 4, 1)

TIMESHEET_PERSON = "Ilvane Torrusk"
TIMESHEET_YEAR = 2024
TIMESHEET_MONTH = 2

# Models are trained on projects created before this UTC timestamp.
TRAINING_CUTOFF = datetime(2024, 1, 1)

# Range of historical years used for forecasting.
FIRST_YEAR = 2021
LAST_YEAR = 2024

# Number of batches a stored feed is split into when it is merged or replayed as a stream.
BATCHES = 3

# Free-form labels and tasks, mapped to their flag column names.
LABEL_FLAGS = {
    "a_Discuss": "a_discuss",
    "a_NoReport": "a_noreport",
    "Customer:Quillon": "customer_quillon",
    "Remote": "remote",
    "remote": "label_remote",
    "v2.0": "v2_0",
    "state": "label_state",
}
TASK_FLAGS = {
    "Coding": "coding",
    "Automation": "automation",
    "DataCare": "datacare",
    "WebApp": "webapp",
    "webapp": "task_webapp",
    "Data.Viz": "data_viz",
}

TEAM_KPIS = (
    Command("trained", "int", "/trained"),
    Command("computesaved", "time", "/computesaved"),
)
TEAM_COMMANDS = (
    *TEAM_KPIS,
    Command("grant", "str", "/grant"),
    Command("grants", "list", "/grants"),
    Command("keyword", "list", re.compile("/keywords?")),
)

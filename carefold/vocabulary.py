"""Concept and type codes of the clinical dictionary.

The codes are the dictionary's own numbers; every job takes them from here so
that one site can override a list without touching job code.
"""

from __future__ import annotations

# Encounter types counted as clinic visits.
CLINIC_TYPES = (1, 2, 3, 4, 10, 13, 14, 15, 17, 19, 22, 23, 26, 43, 47)
# Programme classes of encounter types.
ADULT_TYPES = (1, 2, 14, 17, 19)
PAEDIATRIC_TYPES = (3, 4, 15, 26)
PMTCT_TYPES = (10, 11, 12, 44, 46, 47)
LAB_TYPES = (5, 6, 7, 8, 9, 45, 87)
OUTREACH_TYPE = 21
DEATH_REPORT_TYPE = 31
LAB_ROW_TYPE = 99999  # type given to lab results that arrived without a visit
LAB_ROW_ID_OFFSET = 100_000_000  # id of such a row is its smallest obs_id plus this
# Types of the running-state (summary) table: clinic, lab, outreach, antenatal.
SUMMARY_TYPES = CLINIC_TYPES + (5, 6, 7, 8, 9, 21, 32, 33, LAB_ROW_TYPE)
# Types whose later rows carry no visit number.
UNNUMBERED_TYPES = (5, 6, 7, 8, 9, 21)
PEP_TYPES = (56, 57)

# Answers.
YES, NO, NONE, DIED = 1065, 1066, 1107, 159
POSITIVE, NEGATIVE, INDETERMINATE, POOR_SAMPLE = 703, 664, 1138, 1304

# Plan answers.
START, CONTINUE, FORMULATION, CHANGE, STOP = 1256, 1257, 1258, 1259, 1260
SUBSTITUTE, RESTART, DOSE_CHANGE = 1849, 1850, 981

# Questions.
ARV_PLAN, TB_PLAN, PCP_PLAN, TB_PROPHYLAXIS_PLAN = 1255, 1268, 1261, 1265
ARVS_STARTED, ARVS_CURRENT, ARVS_SELF_REPORTED = 1250, 1088, 2154
ARV_DRUG_QUESTIONS = (ARVS_STARTED, ARVS_CURRENT, ARVS_SELF_REPORTED)
CARE_STATUS = 9082
RTC = 5096
RTC_OTHER = (1502, 1777)
TEST_ORDERED = 1271
MED_DURATION_GROUP = 1922
DURATION_DAYS, DURATION_WEEKS, DURATION_MONTHS = 1892, 1893, 1894
REASON_MISSED = 1733
DEATH_DATE_OBS = 1570
SCHEDULED_VISIT = 1246

# Labs and vitals.
VL, CD4, CD4_PCT, HB, AST, CREATININE, XRAY = 856, 5497, 730, 21, 653, 790, 12
LAB_KINDS = {"vl": VL, "cd4": CD4, "cd4_pct": CD4_PCT, "hb": HB, "ast": AST, "creatinine": CREATININE}
WEIGHT, HEIGHT, TEMP, SPO2, SYSTOLIC, DIASTOLIC, PULSE = 5089, 5090, 5088, 5092, 5085, 5086, 5087
VITALS = {"weight": WEIGHT, "height": HEIGHT, "temp": TEMP, "spo2": SPO2,
          "systolic_bp": SYSTOLIC, "diastolic_bp": DIASTOLIC, "pulse": PULSE}

# ARV drug answers and the treatment line they indicate.
FIRST_LINE_DRUGS = (6467, 6964, 792, 633, 631)
SECOND_LINE_DRUGS = (794,)
THIRD_LINE_DRUGS = (6156,)

# Person attribute types.
ATTR_PHONE, ATTR_HOME_CLINIC, ATTR_ENTRY_POINT, ATTR_TEST_PATIENT = 10, 7, 16, 28

# Identifier types in order of preference for the single best identifier.
IDENTIFIER_TYPES = (8, 3, 1, 4, 27, 5)
IDENTIFIER_COLUMNS = (8, 3, 1, 4, 27, 5, 28)
PROFILE_IDENTIFIER_TYPES = (8, 3, 27)

"""Code lists of the register and of the patient line-list export."""

# ATC code to drug abbreviation, as the register's drug list defines them.
DRUG_CODES = {
    "J05AE08": "ATV",
    "J05AE10": "DRV",
    "J05AF01": "AZT",
    "J05AF04": "D4T",
    "J05AF05": "3TC",
    "J05AF06": "ABC",
    "J05AF07": "TDF",
    "J05AF09": "FTC",
    "J05AG01": "NVP",
    "J05AG03": "EFV",
    "J05AR10": "LPV",
    "J05AX12": "DTG",
}

# Order in which drugs are written inside a regimen name.
CANONICAL_DRUG_ORDER = ["TDF", "D4T", "AZT", "ABC", "3TC", "FTC", "EFV", "NVP", "LPV", "ATV", "DRV", "DTG"]

# Value labels of coded patient fields.
GENDER_LABELS = {"1": "Male", "2": "Female", "95": "Missing", "99": "Missing"}
HAART_LABELS = {"0": "Not on ART", "1": "On ART"}
OUTCOME_LABELS = {
    "10": "HIV-related death",
    "11": "Death unknown link",
    "20": "In care",
    "30": "Transferred out",
    "31": "Transferred out",
    "40": "LTFU",
    "41": "LTFU",
    "95": "Unknown",
}
METHOD_LABELS = {"0": "New", "1": "Transfer In", "88": "Missing"}

# Register outcome codes used by the cascades.
OUTCOME_IN_CARE = "20"
OUTCOMES_TRANSFERRED_OUT = ("30", "31")
OUTCOME_DEATH_UNKNOWN_LINK = "11"
METHOD_NEW = "0"
METHOD_TRANSFER_IN = "1"

# Line-list export literals (French labels of the reporting tool).
EXPORT_ACTIVE = "OUI"
EXPORT_EXIT_OUTCOMES = ("Décédé", "Transféré ailleurs", "Perdu de vue")
EXPORT_NEW = "Nouveau"
EXPORT_NAIVE = "Aucun (naïf)"
EXPORT_CRAG_POSITIVE = "Positif"
EXPORT_FIRST_LINE_VISIT = "1T3O"

# Hospital database literals.
HOSP_ON_ART = "Sous ARV"
HOSP_YES = "Oui"
HOSP_LAM_READ = ("Positif", "Négatif")
HOSP_LAM_POSITIVE = "Positif"
HOSP_LAM_ON_TB_TREATMENT = "Sous Traitement TB"
HOSP_CRAG_DONE = ("Sang Nég", "Sang pos")
HOSP_CRAG_POSITIVE = "Sang pos"

# Free-text visit results: prefixes meaning "not done / pending", dropped
# before the first letter decides the sign.
FREE_TEXT_SKIP_PREFIXES = ("pa", "pc", "pn", "nf")

"""Analyses composed from the operators: registers, AHD cascade, regimens, reports, audits."""

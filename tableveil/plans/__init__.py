"""Whole-table plans: policies, releases, audits, profiles and the jobs that run them."""

"""Imports, copies, upserts and exports of the person table."""

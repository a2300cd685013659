"""Structured Streaming jobs that keep postings, settlement, ledger totals and
document changes current as rows arrive, each equal to its batch twin once
every row has arrived. Back-dated rows are legal, so no stream drops rows by a
watermark on a business date."""

"""Deployment defaults.

Every job takes these as keyword arguments; the values here are the ones a
default deployment uses.
"""

from __future__ import annotations

# Topic that receives one raw lookup reply per polled address.
RAW_TOPIC = "raw_deposit_status"
# Topic that receives newly detected completed transactions.
COMPLETED_TOPIC = "completed_deposits"
# Topic that receives corrections of earlier detections.
CORRECTIONS_TOPIC = "corrected_deposits"
# Prefix of the status service; the address is appended without escaping.
LOOKUP_URL_PREFIX = "https://deposit-lookup.example/v2/status/"
# Attempts per address and round (the first request plus immediate retries).
MAX_ATTEMPTS = 2
# Read timeout of one lookup request.
READ_TIMEOUT_MS = 1000
# Lookups that one task keeps going at a time.
REQUESTS_IN_FLIGHT = 32
# Length of one detection batch when a topic is replayed by time.
BATCH_MINUTES = 10
# Days of an address's replies that one fold of a batch replay holds.
FOLDED_DAYS = 28
# How long detector state for an address lives without new activity.
STATE_TIMEOUT_MINUTES = 60
# Per-trigger cap on offsets read from a topic.
MAX_OFFSETS_PER_TRIGGER = 10_000
# Capped steps whose messages are read from the topic's files together.
STEPS_READ_AHEAD = 50
# State partitions of a stream that takes one status file at a time.
FILE_STATE_PARTITIONS = 4
# Rows shown by the console previews.
PREVIEW_ROWS = 20

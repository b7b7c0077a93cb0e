"""Producer log lines: ``<time>Z [Producer] Sent [FRAUD|legit] transaction <id> — $<amount>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnguard.functions.text import strip_ws

# The announcement of one sent transaction. The dash is U+2014 with single spaces;
# the id allows ASCII letters, digits and hyphens; the amount is unsigned.
SENT_PATTERN = r"\[Producer\] Sent \[(FRAUD|legit)\] transaction ([A-Za-z0-9-]+) — \$([0-9.]+)"

# Lines of the container daemon rather than of the application.
DAEMON_ERROR_MARKERS = ["No such container", "Error response"]

PRODUCER_CONTAINER = "txn-producer"


def is_kept_line(stripped: Column) -> Column:
    """False for blank lines and daemon error lines."""
    keep = stripped != ""
    for marker in DAEMON_ERROR_MARKERS:
        keep = keep & ~stripped.contains(marker)
    return keep


def split_capture_time(stripped: Column) -> tuple[Column, Column]:
    """(time token, message): the first token when it ends in Z, and the rest of the line."""
    token = F.regexp_extract(stripped, r"^(\S+)", 1)
    has_time = token.endswith("Z")
    message = F.when(has_time, F.regexp_replace(stripped, r"^\S+\s?", "")).otherwise(stripped)
    return F.when(has_time, token), message


def sent_fields(message: Column) -> tuple[Column, Column, Column, Column]:
    """(is_transaction, label, tid, amount) of a message."""
    matched = message.rlike(SENT_PATTERN)
    label = F.when(matched, F.regexp_extract(message, SENT_PATTERN, 1))
    tid = F.when(matched, F.regexp_extract(message, SENT_PATTERN, 2))
    amount = F.when(matched, F.regexp_extract(message, SENT_PATTERN, 3).try_cast("double"))
    return matched, label, tid, amount


def strip_line(line: Column) -> Column:
    """The line without surrounding white space."""
    return strip_ws(line)

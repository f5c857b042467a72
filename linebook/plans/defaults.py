"""Default parameters shared by the predefined queries."""

# The time zone of all dates in the feeds.
ZONE = "+08:00"

# The highest-volume subscriber, and the month used to query its history.
SWITCHBOARD = "18600000007"
MAY_2017 = ("20170501", "20170601")

# The range of person keys for partial scans and copies.
PERSON_KEY_RANGE = ("1001", "1003")

"""Composite keys for joining and grouping battery lab data."""

# A unit is one test on one channel. Each unit has one export.
UNIT_KEY = ["test_id", "channel_id"]
# A run window is one time interval during which a unit ran.
WINDOW_KEY = [*UNIT_KEY, "window_no"]
# A segment is one run window within one of its listed result databases.
SEGMENT_KEY = [*WINDOW_KEY, "db_pos"]
# One charge and discharge cycle of a unit.
CYCLE_KEY = [*UNIT_KEY, "Cycle_Index"]
# Channel and sensor IDs repeat across cyclers, so they are only unique within a database.
CHANNEL_KEY = ["db", "channel_id"]
SENSOR_KEY = ["db", "auxch_id"]
# Deduplication key for a measurement, which may be sent more than once.
SAMPLE_KEY = [*CHANNEL_KEY, "data_type", "date_time"]

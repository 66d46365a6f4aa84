"""The test catalog: units, their run windows and the databases that store their data."""

"""Jobs that keep stored tables current as history and metering files arrive.

Rows can be days late and are never dropped for it, so no job uses a watermark. What has to be
remembered per query lives in date-partitioned tables instead of the state store, and a batch reads
only the days that it touches.
"""

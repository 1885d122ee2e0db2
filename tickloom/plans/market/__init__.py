"""Daily market job: raw zone, four-hour alignment, processed zone and star schema warehouse."""

"""Launch analytics for the new drug: distribution, KPIs, trends and web traffic."""

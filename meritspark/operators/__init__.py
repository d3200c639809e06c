"""DataFrame operators: cleaning, scoring, anomalies, peer groups, reports, accounts, activity, snapshots."""

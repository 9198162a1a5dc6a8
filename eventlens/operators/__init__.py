"""DataFrame-to-DataFrame operators: filters, activity, funnels, retention, checks, audits."""

"""Raw feed messages: validation, subscriptions and schema drift detection."""

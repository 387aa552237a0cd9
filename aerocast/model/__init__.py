"""The one-hour-ahead temperature model: features, polynomial expansion, scaling, least squares."""

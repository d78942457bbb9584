"""Models fitted to incident records: patrol posts and beats, classifiers, forecasts, risk maps."""

"""Batch jobs. Each public function takes the session and the folder holding
the input tables (plus optional parameters) and returns its result frame."""

"""Jobs: each public function takes a session and the folder holding the tables."""

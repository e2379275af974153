"""Models of single users: who will buy, who will leave, whom the test arm moves, and what a user will be worth."""

"""Jobs that turn raw statements into consolidated expenses and their summary."""

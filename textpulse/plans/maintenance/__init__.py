"""Result table maintenance: audits, cleanup and refreshes."""

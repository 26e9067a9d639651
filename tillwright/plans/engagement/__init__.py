"""User engagement: sessions, funnels, retention and campaign attribution."""

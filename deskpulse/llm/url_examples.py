"""Made-up addresses that show which pages to block, to learn a filter from.

Blocked are gambling, pharmacies, adult pages, trackers, link farms, pirated files
and doubtful loans.  Prefixes, endings and kinds of paths are alike on both sides,
so that only the words tell them apart.
"""

BLOCKED = (
    "http://www.lucky-casino.example.com/en/1204",
    "https://casino-bonus.example.net/play?ref=x",
    "http://m.win-casino-cash.example.org/de/77.html",
    "https://grand-casino-online.example.com/",
    "http://blog.vegas-casino.example.net/fr/310/",
    "https://www.slots-and-casino.example.org/en/9",
    "http://free-slots.example.com/es/5512",
    "https://big-win-slots.example.net/en/41#top",
    "http://www.jackpot-win.example.org/en/8080/",
    "https://m.poker-cash.example.com/de/12",
    "http://online-poker-win.example.net/",
    "https://sports-bets.example.org/en/66.html",
    "http://www.best-bets.example.com/fr/204",
    "https://bets-today.example.net/es/19?page=2",
    "http://m.live-betting.example.org/en/7731",
    "https://free-bet-bonus.example.com/en/3/",
    "http://www.discount-pills.example.com/en/1450",
    "https://buy-pills-online.example.net/de/88",
    "http://cheap-pharmacy.example.org/fr/931.html",
    "https://m.diet-pills.example.com/es/27",
    "http://blog.pills-without-prescription.example.net/en/600",
    "https://www.cheap-meds.example.org/en/5#top",
    "http://cheap-viagra.example.com/en/9001/",
    "https://weight-loss-pills.example.net/",
    "http://www.adult-videos.example.com/en/4410",
    "https://adult-chat.example.net/de/36",
    "http://m.xxx-adult.example.org/en/818.html",
    "https://hot-xxx-tube.example.com/fr/72",
    "http://porn-tube.example.net/es/1003",
    "https://www.free-porn-videos.example.org/en/55/",
    "http://sexy-cams.example.com/en/640",
    "https://blog.adult-dating.example.net/fr/8",
    "http://ads-server.example.com/en/2020",
    "https://www.click-ads.example.net/de/14.html",
    "http://track-clicks.example.org/en/9912",
    "https://m.ads-banner-track.example.com/es/300",
    "http://popup-ads.example.net/",
    "https://user-tracking.example.org/fr/63?page=2",
    "http://www.ad-tracker.example.com/en/17",
    "https://pixel-track.example.net/en/5005/",
    "http://link-farm.example.com/en/88",
    "https://www.spam-links.example.net/de/1200",
    "http://seo-spam.example.org/fr/4.html",
    "https://m.backlink-farm.example.com/en/3121",
    "http://blog.cheap-backlinks.example.net/es/90",
    "https://mass-spam-mailer.example.org/en/271#top",
    "http://article-farm.example.com/de/7000/",
    "https://www.cracked-software.example.com/en/16",
    "http://free-warez.example.net/fr/808",
    "https://torrent-movies.example.org/en/2929",
    "http://m.serial-keygen.example.com/de/45.html",
    "https://full-crack-download.example.net/en/600",
    "http://www.payday-loans.example.com/en/1111",
    "https://fast-cash-loans.example.net/es/22",
    "http://no-credit-check-loans.example.org/",
    "https://m.easy-money-now.example.com/en/730",
    "http://www.get-rich-quick.example.net/fr/51",
    "https://free-crypto-giveaway.example.org/en/94",
    "http://cheap-replica-watches.example.com/de/3030",
    "https://www.replica-handbags.example.net/en/12/",
)

ALLOWED = (
    "http://www.garden-notes.example.com/en/1204",
    "https://city-library.example.net/catalogue?ref=x",
    "http://m.river-weather.example.org/de/77.html",
    "https://national-museum.example.com/",
    "http://blog.mountain-hikes.example.net/fr/310/",
    "https://www.school-of-music.example.org/en/9",
    "http://open-lectures.example.com/es/5512",
    "https://history-of-rome.example.net/en/41#top",
    "http://www.bread-recipes.example.org/en/8080/",
    "https://m.train-times.example.com/de/12",
    "http://chess-club.example.net/",
    "https://daily-news.example.org/en/66.html",
    "http://www.star-charts.example.com/fr/204",
    "https://birds-of-the-north.example.net/es/19?page=2",
    "http://m.town-council.example.org/en/7731",
    "https://free-textbooks.example.com/en/3/",
    "http://www.health-advice.example.com/en/1450",
    "https://family-doctor.example.net/de/88",
    "http://children-hospital.example.org/fr/931.html",
    "https://m.first-aid.example.com/es/27",
    "http://blog.nursing-school.example.net/en/600",
    "https://www.medical-journal.example.org/en/5#top",
    "http://physics-forum.example.com/en/9001/",
    "https://running-shoes-review.example.net/",
    "http://www.film-archive.example.com/en/4410",
    "https://theatre-tickets.example.net/de/36",
    "http://m.photo-album.example.org/en/818.html",
    "https://short-stories.example.com/fr/72",
    "http://language-course.example.net/es/1003",
    "https://www.poetry-corner.example.org/en/55/",
    "http://winter-sports.example.com/en/640",
    "https://blog.sailing-trip.example.net/fr/8",
    "http://python-guide.example.com/en/2020",
    "https://www.data-handbook.example.net/de/14.html",
    "http://open-maps.example.org/en/9912",
    "https://m.web-standards.example.com/es/300",
    "http://code-review.example.net/",
    "https://network-basics.example.org/fr/63?page=2",
    "http://www.math-lessons.example.com/en/17",
    "https://thinking-machines.example.net/en/5005/",
    "http://organic-farm.example.com/en/88",
    "https://www.farm-museum.example.net/de/1200",
    "http://the-other-shore.example.org/fr/4.html",
    "https://m.there-and-back.example.com/en/3121",
    "http://blog.then-and-now.example.net/es/90",
    "https://weather-station.example.org/en/271#top",
    "http://article-archive.example.com/de/7000/",
    "https://www.software-manual.example.com/en/16",
    "http://station-radio.example.net/fr/808",
    "https://nation-and-state.example.org/en/2929",
    "http://m.bicycle-repair.example.com/de/45.html",
    "https://full-text-search.example.net/en/600",
    "http://www.savings-bank.example.com/en/1111",
    "https://tax-office.example.net/es/22",
    "http://consumer-rights.example.org/",
    "https://m.house-building.example.com/en/730",
    "http://www.garden-tools.example.net/fr/51",
    "https://ocean-research.example.org/en/94",
    "http://clock-maker.example.com/de/3030",
    "https://www.leather-craft.example.net/en/12/",
)

"""Web pages written by hand, in layouts that the training pages don't have, made up for the tests.

In each, ``+`` opens a line of the article and ``-`` one that isn't: what follows is
its markup. Other lines are markup without text.
"""

PAGES = """
<div class='container'><div class='row'><div class='col-md-8'>
+<h1>Bridge reopens after two years</h1>
+<p>The old bridge over the mill stream was opened again on Friday, two years after the flood that took its middle arch away.</p>
+<p>Engineers had to rebuild both piers from the river bed up, which took a summer longer than planned.</p>
</div><div class='col-md-4'>
-<h4>Most read</h4>
-<ul><li><a href=a>Town hall roof to be mended</a></li>
-<li><a href=b>Market moves to the square</a></li></ul>
-<p>Subscribe to our newsletter and get the news in your inbox.</p>
</div></div><div id='disqus_thread'>
-<p>Great news, I missed that bridge so much!</p>
-<p>About time. Reply</p>
</div></div>
====
<article>
+<h1>How we moved our garden</h1>
+<p>It began with a letter from the landlord, who wanted the yard back by spring and had no other plot to offer us.</p>
+<p>So we dug up every rose and carried them across town in a borrowed van.</p>
<section class='responses'>
-<p>Lovely story, thank you for sharing it with us.</p>
</section><div class='gdpr'>
-<p>We value your privacy and use cookies to improve this site.</p>
</div></article>
====
<div id='mw-content-text'><div role='note' class='hatnote'>
-For other uses, see <a href=x>Harbour (disambiguation)</a>.
</div>
+<p>A harbour is a sheltered body of water where ships can be moored, and it may be natural or built by people.</p>
+<h2>History<span class='mw-editsection'>[<a href=e>edit</a>]</span></h2>
+<p>The oldest known harbour was found at the coast of a dry gulf, with anchors still lying on the ground.</p>
</div><div id='footer'>
-<p>Text is available under a free licence; see terms of use.</p>
</div>
====
<main><div><div>
+<h1>Council votes for later buses</h1>
+<p>Buses will run until midnight from the first of May, the council decided by a single vote on Monday evening.</p>
</div><div>
-<h3>Comments</h3>
-<p>Anna: finally, my shift ends at eleven.</p>
-<p>Piet: who will pay for this?</p>
</div></div></main>
====
<body><p class='topbar'>
-<a href=1>Home</a> | <a href=2>Archive</a> | <a href=3>About</a></p>
+<h1>Notes on sharpening</h1>
+<p>A dull plane tears the wood, and no amount of force will make up for an edge that was never flat to begin with.</p>
+<ul><li>Start with the coarse stone and stay on it.</li>
+<li>Turn the blade and take off the burr.</li></ul>
-<p>© 2019 the workshop</p>
====
<div class='page-wrap'><div class='masthead'>
-<a href=/>The Daily Lantern</a></div><div class='story-wrap'>
+<h1>Snow closes the pass</h1>
+<p>Drivers were turned back at the toll house after half a metre of snow fell overnight on the northern side.</p>
<div class='ad-slot'>
-<p>Advertisement</p>
</div>
+<p>The road is expected to stay shut until ploughs arrive from the valley.</p>
</div><div class='recommended'>
-<h3>You may also like</h3>
-<a href=q>Ten walks for a wet weekend</a>
</div></div>
====
<header>
-<nav><a href=/>Start</a> <a href=/b>Blog</a></nav>
</header><section><div class='inner'>
+<h2>Why the tide is late</h2>
+<p>Each day the moon has moved on a little, so the earth must turn a bit further before the same shore faces it again.</p>
+<blockquote><p>The sea keeps its own clock.</p></blockquote>
</div></section><section class='signup'>
-<p>Sign up to get one letter a week.</p>
-<form><button>Join</button></form></section>
====
<table><tr><td width=150>
-<a href=1>News</a><br><a href=2>Links</a>
</td><td>
+<h1>Minutes of the spring meeting</h1>
+<p>The treasurer read out the accounts, which were accepted without questions by all members who were present.</p>
+<p>The next meeting is in June.</p>
</td></tr></table>
====
<div class='cookie-bar'>
-<p>This website uses cookies. By continuing you accept our policy.</p>
-<button>Accept all</button></div><div class='content-area'>
+<h1>A soup for cold days</h1>
+<p>Fry the onions slowly until they are dark, then add the stock and let it simmer for as long as you can wait.</p>
+<ol><li>Three onions, sliced</li>
+<li>A litre of stock</li></ol></div><div class='comments-area'>
-<p>I used leeks and it was delicious!</p></div>
====
<div id='app'><div class='x1 y2'><div class='z9'>
+<h1>Team wins in extra time</h1>
+<p>A header in the last minute decided the match, which had seen neither side create much in the two hours before.</p>
+<p>The return match will be played next week.</p>
</div><div class='k3'>
-<p>Share</p>
-<a href=t>Tweet this</a>
</div></div><footer>
-<p>All rights reserved.</p></footer></div>
====
<div class='post'>
+<h1>Learning to read maps</h1>
+<p>Contours tell you more than any path does, once you have walked a few hills with the sheet open in your hand.</p>
+<figure><img src=m><figcaption>The ridge from the south</figcaption></figure></div>
<div class='author-box widget'>
-<p>About the author: she walks and writes.</p></div>
<div class='widget trending'>
-<h4>Trending</h4>
-<p><a href=1>The last ferry</a></p></div>
====
<article><header>
+<h1>The clockmaker's daughter</h1>
</header>
+<p>Nobody in the village could say when the shop had first opened, only that its window had always been lit.</p>
+<p>She wound the clocks each evening, all but one.</p>
<aside>
-<p>Read more stories in our app.</p></aside>
+<p>That one had stopped on the night her father left.</p></article>
====
<div class='wrapper'><div class='breadcrumbs'>
-<a href=/>Home</a> &gt; <a href=/p>Plants</a></div><div class='text'>
+<h1>Mosses of the north wall</h1>
+<p>Where the sun never reaches, a dozen kinds of moss share a few square metres of damp stone without any sign of a contest.</p></div>
<div class='tags'>
-<a href=1>moss</a> <a href=2>walls</a></div></div>
====
<div role='main'>
+<h1>New rules for kites</h1>
+<p>From this autumn kites may only be flown on the eastern beach, where there are no lines and few bathers.</p></div>
<div role='complementary'>
-<p>Weather: rain later.</p></div><div role='contentinfo'>
-<p>Contact us at the office.</p></div>
====
<div class='layout'><div class='primary'>
+<h1>Repairing a wicker chair</h1>
+<p>Soak the new canes overnight, or they will snap at the first bend and you will have to start the row again.</p>
<div class='promo-box'>
-<p>Buy our tools with ten percent off today!</p></div>
+<p>Weave from the back to the front.</p></div><div class='secondary'>
-<p>Opening hours: nine to five.</p></div></div>
====
<div class='alert alert-warning'>
-<p>You are using an outdated browser.</p></div><div class='container'>
+<h1>What bees see</h1>
+<p>Flowers that look plain white to us carry bold marks in a light that our eyes don't catch and theirs do.</p>
+<h3>Colours</h3>
+<p>Red is black to a bee.</p></div>
====
<section class='article-page'><div>
+<h1>Library opens on Sundays</h1>
+<p>Readers had asked for it for years, and a gift from a former teacher now pays for the extra staff that it needs.</p></div>
<div id='respond'>
-<h3>Leave a reply</h3>
-<p>Your email address will not be published.</p></div><ol class='commentlist'>
-<li><p>Wonderful, see you there!</p></li></ol></section>
====
<div><div><div><div>
+<h1>The longest day</h1>
+<p>In the far north the sun only dips towards the hills around midnight and climbs again before it has touched them.</p>
+<p>People sleep behind thick curtains.</p></div></div></div>
<div><p>
-<a href=1>Terms</a> <a href=2>Privacy</a> <a href=3>Imprint</a></p></div></div>
====
<div class='site-header'>
-<p>Independent news since 1990</p></div><div class='single'><div class='entry'>
+<h1>Ferry fares to rise</h1>
+<p>A crossing will cost half as much again from July, the company said, and blamed the price of fuel for the change.</p></div>
<div class='sharedaddy'>
-<p>Share this:</p></div><div class='jp-relatedposts'>
-<h3>Related</h3>
-<p><a href=z>Harbour wall needs work</a></p></div></div>
====
<div class='bd'><div class='paywall-notice'>
-<p>Sign in or subscribe to read without limits.</p></div><div class='copy'>
+<h1>Old maps found in attic</h1>
+<p>The sheets had been used to wrap plates and show the coast as it was before the great storm moved the river mouth.</p>
+<p>They will be shown in the town museum.</p></div></div><div class='ft'>
-<p>Copyright 2021 Lantern Media</p></div>
"""


def handmade_pages() -> list[tuple[str, str]]:
    """Each page with its blocks' marks in order, ``+`` or ``-``."""
    pages = []
    for page in PAGES.split("===="):
        lines = page.strip().split("\n")
        pages.append(("\n".join(line.lstrip("+-") for line in lines), "".join(line[0] for line in lines if line[0] in "+-")))
    return pages
